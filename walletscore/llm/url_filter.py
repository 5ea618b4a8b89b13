"""Match URLs against allow and block rules with a sort-merge range join.

Reversing a host's labels gives it and all its subdomains a common key prefix: ``example.org``
covers the half-open interval from ``org.example.`` to ``org.example/``. These intervals are either
nested or disjoint, so a single pass over rules and URLs in key order needs only a stack of active
rules.

URLs are range-partitioned into roughly equal partitions, and each rule is replicated to every
partition it overlaps, so the rules need not be broadcast. Boundaries can fall inside a host, which
spreads a skewed host across partitions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.llm.tables import as_id, text_or_empty
from walletscore.operators.running import with_range_index
from walletscore.operators.skew import ROWS_PER_TASK
from walletscore.session import get_parallelism

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SAMPLED_URLS_PER_SLICE = 40
_VERDICT_SCHEMA = "page_id long, host string, path string, rule string, verdict string"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Return the URL's ASCII-lowercased host, or an empty string if the URL has no ``://``."""
    return _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))


def reversed_host(host: Column) -> Column:
    """Return the host's reverse-domain key: ``www.example.org`` becomes ``org.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


@dataclass
class _ActiveHostRules:
    """Rules for a host whose key interval contains the current scan position."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        self.path_lengths.add(len(path))
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.path_lengths:
            if verdict := self.verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _classify_sorted_urls(
    default: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Classify the URLs in rows sorted by key, rules first. Input URL rows have a null verdict."""
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns, strict=True):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = (
                    match
                    for active in reversed(stack)
                    for match in active.fitting(path)
                )
                rule, verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, default)
                )
                rules.append(rule)
                verdicts.append(verdict)
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_ActiveHostRules(key, host))
                stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls.append_column("verdict", pa.array(verdicts, pa.string()))


def _sample_range_boundaries(urls: DataFrame) -> list[str]:
    """Estimate even partition boundaries from a sample. They affect load balance, not results."""
    row_count = urls.count()
    num_partitions = max(
        get_parallelism(urls.sparkSession), ceil(row_count / ROWS_PER_TASK)
    )
    fraction = min(1.0, num_partitions * _SAMPLED_URLS_PER_SLICE / max(row_count, 1))
    sampled_keys = sorted(
        key for (key,) in urls.sample(fraction, seed=0).select("place").collect()
    )
    step = max(1, ceil(len(sampled_keys) / num_partitions))
    return sorted(set(sampled_keys[step::step]))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each page (``page_id``, ``url``) against rules (``verdict``, ``host``, ``path``).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, then the one with the longer host, then ``block`` over ``allow``.
    Returns one row per input row with ``page_id``, ``host`` (ASCII-lowercased), ``path``, the
    matched ``rule`` as host plus path, and its ``verdict``. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows are preserved,
    and other columns are ignored. A rule with a null path matches every path; rules with a missing
    host or an unknown verdict are ignored.
    """
    key = reversed_host(F.col("host"))
    urls = pages.select(
        as_id("page_id"),
        host_of(text_or_empty("url")).alias("host"),
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, 2).alias("path"),
    ).withColumns(
        {"key": key, "place": F.concat(key, F.hex(F.xxhash64("page_id", "path")))}
    )
    intervals = (
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .select(
            "verdict", _lower_ascii(F.col("host")).alias("host"), text_or_empty("path")
        )
        .withColumns({"key": key, "key_end": F.regexp_replace(key, r"\.\z", "/")})
    )

    boundaries = _sample_range_boundaries(urls)
    assign_range = partial(
        with_range_index,
        cuts=F.lit(boundaries).cast("array<string>"),
        count=len(boundaries),
    )
    rule_ranges = assign_range(
        assign_range(intervals, "key", name="low"), "key_end", name="high"
    )
    replicated_rules = rule_ranges.withColumn(
        "slice", F.explode(F.sequence("low", "high"))
    )
    return (
        assign_range(urls, "place", name="slice")
        .unionByName(replicated_rules, allowMissingColumns=True)
        .select("slice", "key", "page_id", "host", "path", "verdict")
        .repartitionById(len(boundaries) + 1, "slice")
        .sortWithinPartitions("key", F.asc_nulls_last("verdict"))
        .mapInArrow(partial(_classify_sorted_urls, default), _VERDICT_SCHEMA)
    )
