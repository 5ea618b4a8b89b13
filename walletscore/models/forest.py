"""Random forest hyperparameters, and conversion of stored trees to leaf arrays for scoring."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from walletscore.models.grids import Leaves
from walletscore.vocabulary import PREDICTORS

# Maximum nodes per forest collected to the driver. Binning bounds tree size regardless of account
# count: three predictors with 36 bins each allow 93,311 nodes, so the limit fits 170 such trees.
MAX_NODES = 16_000_000

NODE_FIELDS = (
    "feature",
    "split_value",
    "left_child",
    "right_child",
    "weight_0",
    "weight_1",
)


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. Spark ML supports a maximum depth of 30.

    ``min_samples_leaf`` counts accounts in the tree's bootstrap sample, including repeats.
    """

    n_estimators: int = 100
    max_depth: int = 30
    min_samples_leaf: int = 1


def nodes_to_arrow(nodes_df: DataFrame) -> pa.Table:
    """Collect nodes sorted by tree and position, raising if there are more than ``MAX_NODES``."""
    table = nodes_df.limit(MAX_NODES + 1).toArrow()
    if table.num_rows > MAX_NODES:
        raise ValueError(f"cannot load a forest of more than {MAX_NODES} nodes")
    return table.sort_by([("tree_no", "ascending"), ("position", "ascending")])


def collect_nodes(trees_df: DataFrame) -> pa.Table:
    """Collect stored trees as one row per node, with ``predictors`` set only on root nodes."""
    nodes_df = trees_df.selectExpr(
        "tree_no", "predictors", "posexplode(nodes) AS (position, node)"
    )
    predictors_expr = "if(position = 0, predictors, NULL) AS predictors"
    return nodes_to_arrow(
        nodes_df.selectExpr("tree_no", "position", "node.*", predictors_expr)
    )


def _node_link_indices(nodes: pa.Table) -> list[np.ndarray]:
    """Return each node's root, left and right row indices. A leaf's children point to its root."""
    root = np.arange(nodes.num_rows) - nodes["position"].to_numpy()
    return [
        root,
        *(
            root + nodes[x].fill_null(0).to_numpy()
            for x in ("left_child", "right_child")
        ),
    ]


def prune_small_leaves(nodes: pa.Table, sizes: np.ndarray, min_size: int) -> pa.Table:
    """Collapse every split that has a child smaller than ``min_size`` into a leaf."""
    root, left, right = _node_link_indices(nodes)
    keep_split = (left != root) & (np.minimum(sizes[left], sizes[right]) >= min_size)
    keep_node, level = np.zeros(len(root), bool), np.unique(root)
    while level.size:
        keep_node[level] = True
        level = np.concatenate(
            [children[level[keep_split[level]]] for children in (left, right)]
        )
    position = (keep_node.cumsum() - keep_node.cumsum()[root]).astype(np.int32)
    splits = {name: nodes[name] for name in ("feature", "split_value")}
    splits |= {"left_child": position[left], "right_child": position[right]}
    columns = dict(
        zip(nodes.column_names, nodes.columns, strict=True), position=position
    )
    columns |= {
        name: pc.if_else(keep_split, values, None) for name, values in splits.items()
    }
    return pa.table(columns).filter(keep_node)


@dataclass(frozen=True, eq=False)
class Forest:
    """A forest represented by its leaves. The predicted probability is the mean over all trees."""

    predictors: tuple[str, ...]
    n_trees: int
    leaves: Leaves

    @property
    def base_value(self) -> float:
        """The Shapley baseline: the expected probability when no predictor is known."""
        _, _, share, value = self.leaves
        return float((value * share.prod(axis=1)).sum() / self.n_trees)

    def scores_like(self, other: "Forest") -> bool:
        """Return whether both forests have identical leaves, and therefore identical scores."""
        same_shape = (self.predictors, self.n_trees) == (
            other.predictors,
            other.n_trees,
        )
        return same_shape and all(map(np.array_equal, self.leaves, other.leaves))

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "Forest":
        """Build a forest from ``collect_nodes`` output, computing node bounds breadth-first.

        Trees stored without a predictor order default to ``PREDICTORS``.
        """
        predictors = nodes["predictors"][0].as_py() or PREDICTORS
        feature = pc.index_in(
            nodes["feature"], pa.array(predictors, nodes["feature"].type)
        )
        if feature.null_count > nodes["feature"].null_count:
            raise ValueError(f"a tree splits on a column outside {tuple(predictors)}")
        feature = feature.fill_null(-1).to_numpy()
        position = nodes["position"].to_numpy()
        _, left_child, right_child = _node_link_indices(nodes)
        split_value = nodes["split_value"].to_numpy()
        weight_1 = nodes["weight_1"].to_numpy()
        weight = nodes["weight_0"].to_numpy() + weight_1

        shape = (len(position), len(predictors))
        lower = np.full(shape, -np.inf)
        upper = np.full(shape, np.inf)
        share = np.ones(shape)
        level = roots = np.flatnonzero(position == 0)
        while (splits := level[feature[level] >= 0]).size:
            split_feature = feature[splits]
            left = left_child[splits]
            right = right_child[splits]
            for child in (left, right):
                lower[child], upper[child] = lower[splits], upper[splits]
                share[child] = share[splits]
                share[child, split_feature] *= weight[child] / (
                    weight[left] + weight[right]
                )
            upper[left, split_feature] = np.minimum(
                upper[left, split_feature], split_value[splits]
            )
            lower[right, split_feature] = np.maximum(
                lower[right, split_feature], split_value[splits]
            )
            level = np.concatenate([left, right])

        is_leaf = feature < 0
        leaves = (
            lower[is_leaf],
            upper[is_leaf],
            share[is_leaf],
            weight_1[is_leaf] / weight[is_leaf],
        )
        return cls(tuple(predictors), len(roots), leaves)


@dataclass(frozen=True, eq=False)
class FittedForest:
    """A training result: hyperparameters, nodes in ``collect_nodes`` format, and the model."""

    params: ForestParams
    nodes: pa.Table
    forest: Forest

    def trees(self) -> pa.Table:
        """Return one row per tree for storage: ``tree_no``, ``predictors`` and ``nodes``."""
        roots = np.flatnonzero(self.nodes["position"].to_numpy() == 0)
        offsets = pa.array([*roots, self.nodes.num_rows], pa.int32())
        nodes = self.nodes.select(NODE_FIELDS).to_struct_array().combine_chunks()
        trees = self.nodes.select(["tree_no", "predictors"]).take(roots)
        return trees.append_column("nodes", pa.ListArray.from_arrays(offsets, nodes))
