"""Exact top-k inner product search over a table of M-tree pages.

Vectors are hash-partitioned into shards by id, so duplicate vectors are distributed evenly, and
each shard holds one tree. Every query block is searched against every shard, and each task emits
at most k matches per query.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from walletscore.llm.arrays import segment_ids, concat_ranges
from walletscore.llm.mtree import Page, bulk_load, search
from walletscore.llm.tables import as_id, stored
from walletscore.session import get_parallelism

_PAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "page": pa.int32(),
        "leaf": pa.bool_(),
        "targets": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "radii": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
    }
)
_MATCH_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id or embedding, or with a null or non-finite component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    vector = F.transform(components, lambda x: F.floor(x * scale))
    valid_embeddings = embeddings.where(is_finite & F.col("vec_id").isNotNull())
    return valid_embeddings.select(as_id("vec_id"), vector.alias("vector"))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix with at least ``min_width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_shard(page_size: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    pages = bulk_load(
        rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), page_size
    )
    shard = rows["shard"][0].as_py()
    page_rows = [
        page._asdict()
        | {"shard": shard, "page": page_number, "vectors": page.vectors.ravel()}
        for page_number, page in enumerate(pages)
    ]
    return pa.Table.from_pylist(page_rows, _PAGE_SCHEMA)


def _decode_page(leaf: pa.Scalar, *columns: pa.ListScalar) -> Page:
    targets, vectors, *bounds = (column.values.to_numpy() for column in columns)
    return Page(leaf.as_py(), targets, vectors.reshape(len(targets), -1), *bounds)


def _search_shard(k: int, index: pa.Table, queries: pa.Table) -> pa.Table:
    if not (index.num_rows and queries.num_rows):
        return _MATCH_SCHEMA.empty_table()
    pages = list(map(_decode_page, *index.sort_by("page").select(Page._fields).columns))
    width = pages[0].vectors.shape[1]
    vectors = _to_padded_matrix(queries["vector"], width)[:, :width]
    traversals = search(pages, queries["vec_id"].to_numpy(), vectors, k)
    matches = [
        pa.table(list(traversal.matches()), _MATCH_SCHEMA) for traversal in traversals
    ]
    return pa.concat_tables(matches).combine_chunks()


def _hash_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), count).cast("int")


def _explode_bucket_ids(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def build_index(
    vectors: DataFrame, shard_rows: int = 100_000, page_size: int = 64
) -> DataFrame:
    """Index the output of ``quantize``. The result has one row per M-tree page and can be saved."""
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")

    def build_tree(rows: pa.Table) -> pa.Table:
        return _build_shard(page_size, rows)

    num_shards = max(
        get_parallelism(vectors.sparkSession), ceil(vectors.count() / shard_rows)
    )
    sharded_vectors = vectors.select(
        _hash_bucket(num_shards).alias("shard"), "vec_id", "vector"
    )
    shard_groups = sharded_vectors.repartitionById(num_shards, "shard").groupBy("shard")
    return stored(
        shard_groups.applyInArrow(build_tree, from_arrow_schema(_PAGE_SCHEMA))
    )


def top_inner_products(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 100_000
) -> DataFrame:
    """Return each query's top k matches: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` has columns ``vec_id`` and ``vector``; other columns are ignored. A query never
    matches a row with its own id, and ties are broken by ascending id. If there are fewer than k
    candidates, all are returned, so an empty input gives an empty result. Shorter vectors are
    zero-padded. Duplicate indexed rows are separate candidates, while queries are deduplicated by
    id, keeping the lexicographically greatest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, ceil(queries.count() / block_rows))
    unique_queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    page_groups, query_groups = (
        df.withColumn("task", F.col("block") * num_shards + F.col("shard"))
        .repartitionById(num_blocks * num_shards, "task")
        .groupBy("task")
        for df in (
            index.withColumn("block", _explode_bucket_ids(num_blocks)),
            unique_queries.withColumns(
                {
                    "block": _hash_bucket(num_blocks),
                    "shard": _explode_bucket_ids(num_shards),
                }
            ),
        )
    )
    matches = page_groups.cogroup(query_groups).applyInArrow(
        partial(_search_shard, k), from_arrow_schema(_MATCH_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
