"""Commands that prepare a corpus step by step. Each writes Parquet to a new ``--output``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from walletscore.llm import (
    crawl,
    mixing,
    packing,
    quality,
    repeats,
    url_filter,
    weighted_minhash,
)
from walletscore.session import build_session


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the main text of the archived pages that the URL rules allow."""
    rules = spark.read.csv(
        args.rules, url_filter.RULE_SCHEMA, header=True, enforceSchema=False
    )
    crawl.extract_documents(args.archives, rules, args.output)


def _filter(spark: SparkSession, args: Namespace) -> None:
    """Train a quality classifier on labelled documents and filter the corpus by score."""
    docs = spark.read.parquet(args.documents)
    model = quality.fit_quality_model(docs, spark.read.parquet(args.labels))
    quality.filter_by_quality(docs, model, args.keep_from).write.parquet(args.output)


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each cluster of near duplicates."""
    docs = spark.read.parquet(args.documents)
    duplicate_classes = weighted_minhash.find_duplicate_classes(docs)
    weighted_minhash.deduplicate_by_class(docs, duplicate_classes).write.parquet(
        args.output
    )


def _deduplicate_passages(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate passages, keeping each only in the first document that contains it."""
    docs = spark.read.parquet(args.documents)
    repeats.deduplicate_substrings(
        docs, repeats.RepeatSearchConfig(args.min_bytes)
    ).write.parquet(args.output)


def _mix(spark: SparkSession, args: Namespace) -> None:
    """Upsample or downsample documents to match the target source weights."""
    weights = spark.read.csv(
        args.weights, mixing.WEIGHT_SCHEMA, header=True, enforceSchema=False
    )
    docs = spark.read.parquet(args.documents)
    plan = mixing.plan_mix(docs, weights, args.budget_share, args.max_epochs, args.seed)
    mixing.apply_mix_plan(plan).write.parquet(args.output)


def _pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenise documents and write them as padded training sequences."""
    docs = spark.read.parquet(args.documents)
    packer = packing.HarmonicPacker(args.capacity)
    chunks = packing.pack_documents(docs, args.tokenizer, args.end_id, packer)
    packing.build_padded_sequences(chunks, args.pad_id, args.capacity).write.parquet(
        args.output
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("walletscore.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str, **defaults: float
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in (*path_args, "output"):
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(default), default=default, help=f"({default})"
            )
        return subparser

    add_command("extract", _extract, "archives", "rules")
    add_command(
        "filter", _filter, "documents", "labels", keep_from=quality.QUALITY_THRESHOLD
    )
    add_command("deduplicate", _deduplicate, "documents")
    add_command(
        "cut-passages",
        _deduplicate_passages,
        "documents",
        min_bytes=repeats.RepeatSearchConfig.min_bytes,
    )
    add_command(
        "mix", _mix, "documents", "weights", budget_share=1.0, max_epochs=3.0, seed=0
    )
    pack_parser = add_command(
        "pack",
        _pack,
        "documents",
        "tokenizer",
        capacity=packing.HarmonicPacker.capacity,
    )
    for token_flag in ("--end-id", "--pad-id"):
        pack_parser.add_argument(token_flag, type=int, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)
