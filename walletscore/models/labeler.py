"""Account clustering model that provides proxy labels for a lender with no default history."""

from dataclasses import dataclass

SCALER_SCHEMA = "means array<double>, scales array<double>"
LABELER_SCHEMA = f"labeler_id bigint, {SCALER_SCHEMA}, centroids array<array<double>>, high_risk_cluster int"


@dataclass(frozen=True)
class Scaler:
    """Standardises recency, count and sum, in that order, as ``(x - mean) / scale``."""

    means: list[float]
    scales: list[float]


@dataclass(frozen=True)
class Labeler(Scaler):
    """Scaler parameters, centroids in standardised units, and the high-risk cluster index."""

    centroids: list[list[float]]
    high_risk_cluster: int
    labeler_id: int | None = None
