"""Scalable training of class-balanced random forests with Spark ML.

Spark ML splits only at bin edges, so it cannot distinguish accounts with the same label and the
same bin for every predictor. These are pre-aggregated into a bounded number of weighted rows,
called bundles. Every account contributes to the model, but each training pass, and each additional
fit in a hyperparameter search, scans only the bundles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, inf, isqrt, nextafter
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.functions.constants import nested_literal
from walletscore.models.forest import (
    FittedForest,
    Forest,
    ForestParams,
    nodes_to_arrow,
    prune_small_leaves,
)
from walletscore.operators.labeling import check_label_leakage
from walletscore.operators.quantiles import equal_count_edges
from walletscore.operators.splitting import balanced_weights, lookup_by_class
from walletscore.session import run_concurrently
from walletscore.sources.storage import materialize, new_scratch_path
from walletscore.vocabulary import ACCOUNT, DEFAULT_SEED, LABEL, PREDICTORS

# Each task sends statistics for all active nodes, so it needs enough bundles to amortize that cost.
_BUNDLES_PER_TASK = 20_000

# Spark ML grows a forest's nodes on one thread, so a forest is fitted as concurrent subforests.
N_SUBFORESTS = 4

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# The subset of Spark ML's saved model schema that is read back.
_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, impurityStats array<double>, leftChild int, "
    "rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"
)


@dataclass(frozen=True)
class BundlingParams:
    """Pre-aggregation granularity. By default three predictors give up to 746,496 bundles.

    Each predictor has ``bins`` equal-frequency bins, and the top one is subdivided into
    ``tail_bins`` more so that trees can split inside a long tail. The bootstrap samples whole
    bundles, so rows with the same bins and label are hashed into ``bundles_per_cell`` bundles to
    keep a tree's sample from dropping all of them at once.
    """

    bins: int = 32
    tail_bins: int = 4
    bundles_per_cell: int = 8


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Materialized bundles (``features``, label, ``weight``), bin edges and class weights."""

    bundles: DataFrame
    edges: dict[str, list[float]]
    class_weights: dict[int, float]

    def rows_in(self, nodes: pa.Table) -> np.ndarray:
        """Return the row count of each node, derived from its weighted class counts."""
        weights = self.class_weights.items()
        return sum(
            nodes[f"weight_{label}"].to_numpy() / w for label, w in weights
        ).round()


def bin_predictors(df: DataFrame, edges: dict[str, list[float]]) -> DataFrame:
    """Replace each predictor with its bin index: the number of edges strictly below the value."""
    # Bucketizer includes the lower bound, but a tree sends values equal to the threshold left.
    splits = [
        [-inf, *(nextafter(edge, inf) for edge in bounds), inf]
        for bounds in edges.values()
    ]
    bin_cols = {name: f"_{name}_bucket" for name in edges}
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=[*edges], outputCols=[*bin_cols.values()]
    )
    bin_indices = {
        name: F.expr(f"int({bin_col})") for name, bin_col in bin_cols.items()
    }
    return bucketizer.transform(df).withColumns(bin_indices).drop(*bin_cols.values())


def with_vectors(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector, in model order."""
    return VectorAssembler(inputCols=list(predictors), outputCol="features").transform(
        df
    )


def _round_for_exact_sum(weight: float, row_count: int) -> float:
    """Round a weight so that floating-point sums over ``row_count`` rows are exact."""
    unit = 2.0 ** (row_count.bit_length() - 48)
    return round(weight / unit) * unit


def bundle_accounts(
    df: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    bundling: BundlingParams = BundlingParams(),
    key: Sequence[str] = (ACCOUNT,),
) -> TrainingSet:
    """Bin labelled rows and aggregate them into class-weighted bundles.

    All predictors must be finite. Rows are assigned to bundles by a hash of ``key``. The input is
    scanned several times, so materialize it first if it is expensive to compute.
    """
    check_label_leakage(predictors)
    edges = equal_count_edges(df, predictors, bundling.bins, bundling.tail_bins)
    edges = {name: sorted(set(bounds)) for name, bounds in edges.items()}
    if not all(edges.values()):
        raise ValueError("cannot fit a forest without rows")
    salted_df = df.withColumn("bundle", F.pmod(F.hash(*key), bundling.bundles_per_cell))
    group_cols = [*predictors, LABEL, "bundle"]
    counts_df = materialize(
        bin_predictors(salted_df, edges).groupBy(*group_cols).count()
    )
    class_counts = (
        counts_df.coalesce(1).groupBy(LABEL).agg(F.sum("count"), F.count("*")).collect()
    )
    sizes = {label: n_accounts for label, n_accounts, _ in class_counts}
    weights = {
        label: _round_for_exact_sum(weight, sum(sizes.values()))
        for label, weight in balanced_weights(sizes).items()
    }
    # Bootstrap sampling depends on partitioning and row order, so derive both from bundles alone.
    n_partitions = ceil(
        sum(n_bundles for _, _, n_bundles in class_counts) / _BUNDLES_PER_TASK
    )
    sorted_df = counts_df.repartition(n_partitions, *group_cols).sortWithinPartitions(
        *group_cols
    )
    bundles_df = with_vectors(sorted_df, predictors).select(
        "features",
        F.col(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA),
        (F.col("count") * lookup_by_class(weights, "double")).alias("weight"),
    )
    return TrainingSet(bundles_df, edges, weights)


def fit_subforest(
    train_set: TrainingSet, params: ForestParams, n_trees: int, seed: int
) -> RandomForestClassificationModel:
    """Fit a subforest of ``n_trees`` trees. Each split considers floor(sqrt(m)) of m predictors."""
    estimator = RandomForestClassifier(
        labelCol=LABEL,
        weightCol="weight",
        numTrees=n_trees,
        maxDepth=params.max_depth,
        maxBins=1 + max(map(len, train_set.edges.values())),
        featureSubsetStrategy=str(isqrt(len(train_set.edges))),
        cacheNodeIds=True,
        seed=seed,
    )
    return estimator.fit(train_set.bundles)


def extract_subforest_nodes(
    train_set: TrainingSet, model: RandomForestClassificationModel, tree_offset: int = 0
) -> DataFrame:
    """Return a subforest's nodes in registry format, with feature names and unbinned thresholds."""
    spark = train_set.bundles.sparkSession
    path = new_scratch_path(spark)
    model.write().save(path)
    nodes_df = (
        spark.read.schema(_SAVED_NODE_SCHEMA)
        .parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
    )
    predictors = nested_literal([*train_set.edges], "array<string>")
    feature_index = F.expr("nullif(split.featureIndex, -1)")
    edges = F.get(
        nested_literal([*train_set.edges.values()], "array<array<double>>"),
        feature_index,
    )
    # A bootstrap sample of very few rows can be empty. Give that single-leaf tree equal weights.
    weights_sql = "if(array_max(impurityStats) > 0, impurityStats, array(1D, 1D))"
    return nodes_df.select(
        F.expr(f"treeID + {tree_offset} AS tree_no"),
        F.expr("id AS position"),
        F.get(predictors, feature_index).alias("feature"),
        F.get(edges, F.expr("int(get(split.leftCategoriesOrThreshold, 0))")).alias(
            "split_value"
        ),
        F.expr("nullif(leftChild, -1) AS left_child"),
        F.expr("nullif(rightChild, -1) AS right_child"),
        F.expr(f"{weights_sql}[0] AS weight_0"),
        F.expr(f"{weights_sql}[1] AS weight_1"),
        F.when(F.col("id") == 0, predictors).alias("predictors"),
    )


def fit_forest(
    train_set: TrainingSet,
    params: ForestParams,
    seed: int = DEFAULT_SEED,
    groves: int = N_SUBFORESTS,
) -> FittedForest:
    """Fit a forest. The result is deterministic for the same accounts and arguments.

    ``groves`` is the maximum number of concurrent subforests. Lower it when fitting several
    forests at once.
    """
    subforest_size = ceil(params.n_estimators / groves)

    def fit_and_extract_nodes(offset: int) -> DataFrame:
        n_trees = min(subforest_size, params.n_estimators - offset)
        # Spark ML seeds each task with seed + partition index, so subforests need distant seeds.
        model = fit_subforest(
            train_set, params, n_trees, Random(f"{seed}/{offset}").getrandbits(62)
        )
        return extract_subforest_nodes(train_set, model, offset)

    jobs = [
        partial(fit_and_extract_nodes, offset)
        for offset in range(0, params.n_estimators, subforest_size)
    ]
    node_dfs = run_concurrently(train_set.bundles.sparkSession, jobs)
    nodes = nodes_to_arrow(reduce(DataFrame.union, node_dfs))
    # Spark ML's minInstancesPerNode would count bundles, whose size grows with the data.
    nodes = prune_small_leaves(nodes, train_set.rows_in(nodes), params.min_samples_leaf)
    return FittedForest(params, nodes, Forest.from_nodes(nodes))
