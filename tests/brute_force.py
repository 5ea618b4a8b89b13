"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import json
import re
from collections.abc import Iterable, Sequence
from itertools import permutations
from math import isfinite
from statistics import fmean

import numpy as np

from tests.building import read_rows
from walletscore.vocabulary import PREDICTORS, REQUEST_FIELDS, RFM

Tree = list[dict]


def load_forest(data_dir: str, version: int) -> list[Tree]:
    trees = read_rows(data_dir, "forest_trees")
    return [tree["nodes"] for tree in trees if tree["model_version"] == version]


def champion_version(data_dir: str) -> int:
    aliases = [
        row
        for row in read_rows(data_dir, "model_aliases")
        if row["alias_name"] == "champion"
    ]
    return max(aliases, key=lambda row: row["seq"])["model_version"]


def has_predictors(row: dict) -> bool:
    return all(row[name] is not None and isfinite(row[name]) for name in PREDICTORS)


def _expected_tree_value(
    tree: Tree, node: dict, row: dict, known: Iterable[str]
) -> float:
    weight = node["weight_0"] + node["weight_1"]
    if node.get("feature") is None:
        return node["weight_1"] / weight
    left = tree[node["left_child"]]
    right = tree[node["right_child"]]
    if node["feature"] in known:
        next_node = left if row[node["feature"]] <= node["split_value"] else right
        return _expected_tree_value(tree, next_node, row, known)
    return sum(
        (child["weight_0"] + child["weight_1"])
        / weight
        * _expected_tree_value(tree, child, row, known)
        for child in (left, right)
    )


def probability(
    trees: Sequence[Tree], row: dict, known: Iterable[str] = PREDICTORS
) -> float:
    return fmean(_expected_tree_value(tree, tree[0], row, known) for tree in trees)


def compute_shapley_values(trees: Sequence[Tree], row: dict) -> dict[str, float]:
    """Return each predictor's marginal contribution, averaged over all permutations."""
    contributions = {name: [] for name in PREDICTORS}
    for order in permutations(PREDICTORS):
        coalition_values = [
            probability(trees, row, order[:count]) for count in range(len(order) + 1)
        ]
        for i, name in enumerate(order):
            contributions[name].append(coalition_values[i + 1] - coalition_values[i])
    return {f"contrib_{name}": fmean(values) for name, values in contributions.items()}


def compute_auc(rows: Iterable[dict]) -> float | None:
    """Return the fraction of (high risk, low risk) pairs ranked correctly. Ties count as half."""
    scores = {0: [], 1: []}
    for row in rows:
        scores[row["is_high_risk"]].append(row["probability"])
    if not (scores[0] and scores[1]):
        return None
    return float(np.sign(np.subtract.outer(scores[1], scores[0])).mean() + 1) / 2


def _reject_json_constant(name: str) -> None:
    raise ValueError(name)


def _number(value: object) -> float | None:
    if isinstance(value, str) and re.fullmatch(r" *[-+.eE0-9]+ *", value):
        try:
            value = json.loads(value, parse_int=float)
        except ValueError:
            return None
    return value if isinstance(value, float) and isfinite(value) else None


def validate_request(body: str | None) -> dict:
    """Validate a request body using the standard library JSON parser."""
    rejected = {"accepted": False} | dict.fromkeys(REQUEST_FIELDS)
    try:
        payload = json.loads(
            body or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return rejected | {"errors": "body"}
    values = {
        name: _number(({"threshold": 0.5} | payload).get(name))
        for name in REQUEST_FIELDS
    }
    if values["threshold"] is not None and not 0 <= values["threshold"] <= 1:
        values["threshold"] = None
    errors = ",".join(name for name, value in values.items() if value is None)
    return (
        rejected | {"errors": errors}
        if errors
        else values | {"accepted": True, "errors": None}
    )


def load_validated_requests(data_dir: str) -> dict[int, dict]:
    requests = read_rows(data_dir, "score_requests")
    return {row["request_id"]: row | validate_request(row["body"]) for row in requests}


def standardise_features(accounts: Sequence[dict]) -> np.ndarray:
    points = np.array(
        [[account[name] for name in RFM] for account in accounts], dtype=float
    )
    return (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 0, points.std(axis=0), 1
    )


def assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        clusters = assign_nearest_centroids(points, centroids)
        previous = centroids
        centroids = centroids.astype(float)
        for cluster in set(clusters):
            centroids[cluster] = points[clusters == cluster].mean(axis=0)
        if ((centroids - previous) ** 2).sum() <= tolerance:
            break
    return centroids, iteration


def clustering_cost(points: np.ndarray, clusters: np.ndarray) -> float:
    groups = (points[clusters == cluster] for cluster in set(clusters))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def find_min_clustering_cost(
    points: np.ndarray, n_clusters: int, n_init: int = 100
) -> float:
    """Return the lowest cost over random restarts, seeding half with the largest-norm point."""
    rng = np.random.default_rng(0)
    costs = []
    for restart in range(n_init):
        centroids = rng.choice(points, n_clusters, replace=False)
        if restart % 2:
            centroids[0] = points[(points**2).sum(axis=1).argmax()]
        costs.append(
            clustering_cost(
                points,
                assign_nearest_centroids(
                    points, run_lloyd_kmeans(points, centroids, 0)[0]
                ),
            )
        )
    return min(costs)
