"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and the number of iterations is logarithmic in the component size.
To handle skew, a high-degree node's edges are aggregated in two phases and not shuffled in joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.llm.tables import stored
from walletscore.operators.skew import lookup_join


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, "parent", "left")
    return joined.selectExpr("node", "nvl(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = lookup_join(edges, _find_min_parents(edges), "node", "inner")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    roles_by_node = edges.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, is_child)"
    ).groupBy("node")
    is_unconverged = F.expr("count(*) > 1 AND max(is_child) = 1 AS tangled")
    return roles_by_node.agg(is_unconverged).filter("tangled").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component`` (minimum node id), omitting root nodes."""
    endpoints = [
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("parent"),
    ]
    edges = stored(pairs.select(*endpoints).filter("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = df.drop("component").join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
