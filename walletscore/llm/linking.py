"""Cluster candidate buckets into verified duplicates without enumerating each bucket's pairs.

Two bucket members need no comparison once they are in the same connected component. Members are
first compared with one pivot per bucket, which resolves a group of near-duplicates in linear time.
Each later iteration samples more pivots from outside the bucket's largest component and compares
them with members of other components. Used pivots are removed from their bucket, and a bucket is
resolved once it contains a single component.

Comparisons run in candidate groups, keyed by ``panel``. Each group lists a subset of members and
their pivots once, so a large bucket is spread across tasks. The resulting components are identical
to those from verifying all pairs.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.llm.components import connected_components, with_component
from walletscore.llm.tables import stored
from walletscore.operators.skew import lookup_join

_PIVOT_GROWTH = 64

# A task holds a whole candidate group in memory: the members of one salt and the pivots of one salt.
_MEMBERS_PER_SALT = 100

PairFilter = Callable[[Column, Column], Column]


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their size, ``largest`` component and ``first`` pivot."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.min(F.struct("traits", "node")).alias("first")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(F.struct("size", "component")).alias("largest"),
        F.min("first")["node"].alias("first"),
    )
    return bucket_stats.filter("size > largest.size")


def _with_pivots(
    members: DataFrame, unresolved_buckets: DataFrame, iteration: int
) -> DataFrame:
    """Return the members of unresolved buckets with a ``pivot`` flag and salt counts."""
    num_outside_largest = F.col("size") - F.col("largest.size")
    target_pivots = F.lit(float(_PIVOT_GROWTH**iteration))
    is_sampled = (
        F.pmod(
            F.xxhash64("node", F.lit(iteration)),
            F.ceil(num_outside_largest / target_pivots),
        )
        == 0
    )
    is_pivot = (
        is_sampled & F.expr("component != largest.component")
        if iteration
        else F.expr("node = first")
    )
    return lookup_join(members, unresolved_buckets, "bucket", "inner").select(
        *("bucket", "node", "traits", "component"),
        is_pivot.alias("pivot"),
        F.ceil(F.col("size") / _MEMBERS_PER_SALT).alias("lanes"),
        F.ceil(F.least(num_outside_largest, target_pivots) / _MEMBERS_PER_SALT).alias(
            "pivot_lanes"
        ),
    )


def _group_candidates_by_pivot(
    own: DataFrame, pivots: DataFrame, comparable: Column
) -> DataFrame:
    """Group candidates by pivot, so a pair that shares several buckets is compared only once."""
    pairs = own.join(pivots, comparable).groupBy(
        "node", "component", "other.id", "other.class"
    )
    salt = F.pmod(F.xxhash64("node"), F.max("lanes"))
    stack_expr = (
        "stack(2, node, component, false, id, class, true) AS (node, component, pivot)"
    )
    return (
        pairs.agg(F.xxhash64("id", salt).alias("panel"))
        .selectExpr("panel", stack_expr)
        .distinct()
    )


def _group_candidates_by_salt(
    own: DataFrame, pivots: DataFrame, comparable: Column
) -> DataFrame:
    """Group candidates by salt, dropping members and pivots with no comparison in their group."""
    matched_members = own.join(pivots, comparable, "semi").selectExpr(
        "panel", "node", "component", "false"
    )
    matched_pivots = pivots.join(own, comparable, "semi")
    candidates = matched_members.union(
        matched_pivots.selectExpr("venue", "other.id", "other.class", "true")
    )
    return candidates.toDF("panel", "node", "component", "pivot")


def _build_candidate_groups(
    members: DataFrame, pair_filter: PairFilter, iteration: int
) -> DataFrame:
    """Build candidate groups by pairing every member salt with every pivot salt in a bucket."""

    def compute_salt(num_salts_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), num_salts_col)

    def explode_salts(num_salts_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))

    salted_members = members.withColumn("visited", explode_salts("pivot_lanes"))
    salted_members = salted_members.withColumn(
        "panel", F.xxhash64("bucket", compute_salt("lanes"), "visited")
    )
    pivots = members.filter("pivot").withColumn("visited", explode_salts("lanes"))
    pivots = pivots.select(
        F.xxhash64("bucket", "visited", compute_salt("pivot_lanes")).alias("venue"),
        F.expr("struct(node AS id, component AS class, traits) AS other"),
    )
    is_unlinked_pair = F.expr(
        "panel = venue AND component != other.class AND (NOT pivot OR node > other.id)"
    )
    join_condition = is_unlinked_pair & pair_filter(
        F.col("traits"), F.col("other.traits")
    )
    return (_group_candidates_by_salt if iteration else _group_candidates_by_pivot)(
        salted_members, pivots, join_condition
    )


def link_buckets(
    members: DataFrame,
    pair_filter: PairFilter,
    verify_candidates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``connected_components`` of verified pairs of nodes that share a bucket.

    ``members`` has columns ``bucket``, ``node`` and ``traits``, a small summary of the node. The
    member with the minimum ``traits`` is the first pivot, and ``pair_filter`` must accept the
    ``traits`` of every true match. ``verify_candidates`` receives rows of ``panel`` (the candidate
    group key), ``node``, ``component`` and ``pivot``. It must compare each group's pivots with its
    other rows and return enough component pairs to connect all matches.
    """
    components = members.select("node", F.col("node").alias("component")).limit(0)
    members = members.withColumn("component", F.col("node"))
    for iteration in count():
        members = stored(members)
        unresolved_buckets = stored(_find_unresolved_buckets(members))
        if unresolved_buckets.isEmpty():
            return components
        members = stored(_with_pivots(members, unresolved_buckets, iteration))
        edges = verify_candidates(
            _build_candidate_groups(members, pair_filter, iteration)
        )
        components = connected_components(edges.union(components))
        members = with_component(members.filter("NOT pivot"), components)


def with_nodes(hashed_docs: DataFrame) -> DataFrame:
    """Return each row's ``digest``, ``doc_id`` and ``node``, the minimum id for that digest."""
    nodes = stored(hashed_docs.groupBy("digest").agg(F.min("doc_id").alias("node")))
    return lookup_join(hashed_docs.select("doc_id", "digest"), nodes, "digest", "inner")


def assign_document_classes(
    docs: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` per document, using its own id if it has no ``node``."""
    doc_components = with_component(nodes, components)
    class_ids = doc_components.groupBy("doc_id").agg(F.min("component").alias("id"))
    doc_ids = docs.select(F.col("doc_id").cast("long"))
    return doc_ids.join(class_ids, "doc_id", "left").selectExpr(
        "doc_id", "nvl(id, doc_id) AS class_id"
    )
