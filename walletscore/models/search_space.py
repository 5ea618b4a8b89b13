"""Random forest hyperparameter search space, with random search and Bayesian optimisation."""

from collections.abc import Mapping
from dataclasses import astuple
from itertools import product
from statistics import NormalDist

import numpy as np

from walletscore.models.forest import ForestParams

# Search ranges: 50 to 200 trees, depth 3 to 10, and a minimum leaf size of 1 to 5 rows.
N_ESTIMATORS = range(50, 201)
MAX_DEPTH = range(3, 11)
MIN_SAMPLES_LEAF = range(1, 6)

_CANDIDATES = np.array(list(product(N_ESTIMATORS, MAX_DEPTH, MIN_SAMPLES_LEAF)))

# Gaussian process settings: length scale on the unit cube and noise of the standardised AUC.
_LENGTH_SCALE = 0.4
_NOISE_VARIANCE = 0.05


def sample_random_params(count: int, seed: int) -> list[ForestParams]:
    """Sample hyperparameter combinations uniformly without replacement."""
    samples = np.random.default_rng(seed).choice(_CANDIDATES, count, replace=False)
    return [ForestParams(*params) for params in samples.tolist()]


def _rbf_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    scaled_diffs = (a[:, None] - b[None]) / (
        np.ptp(_CANDIDATES, axis=0) * _LENGTH_SCALE
    )
    return np.exp(-0.5 * (scaled_diffs**2).sum(axis=2))


def suggest_params(
    auc_by_params: Mapping[ForestParams, float], count: int
) -> list[ForestParams]:
    """Return the untried hyperparameters with the highest expected improvement in AUC.

    A Gaussian process models the AUC (Jones, Schonlau and Welch, 1998). To diversify a batch, each
    suggestion's predicted score is treated as observed before selecting the next (kriging believer).
    """
    trials = np.array([astuple(params) for params in auc_by_params])
    scores = np.array(list(auc_by_params.values()))
    scores = (scores - scores.mean()) / (scores.std() or 1.0)
    cdf = np.vectorize(NormalDist().cdf)
    pdf = np.vectorize(NormalDist().pdf)
    for _ in range(count):
        covariance = _rbf_kernel(trials, trials) + _NOISE_VARIANCE * np.eye(len(trials))
        cross_covariance = _rbf_kernel(trials, _CANDIDATES)
        weights = np.linalg.solve(covariance, cross_covariance)
        mean = scores @ weights
        std = np.sqrt((1 - (weights * cross_covariance).sum(axis=0)).clip(1e-12))
        z = (mean - scores.max()) / std
        expected_improvement = std * (z * cdf(z) + pdf(z))
        best = np.where(
            cross_covariance.max(axis=0) < 1, expected_improvement, -np.inf
        ).argmax()
        trials, scores = np.vstack([trials, _CANDIDATES[best]]), np.append(
            scores, mean[best]
        )
    return [ForestParams(*params) for params in trials[len(auc_by_params) :].tolist()]
