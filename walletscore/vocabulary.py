"""Column names and defaults that must be consistent between training and serving."""

ACCOUNT = "account_id"
LABEL = "is_high_risk"

# Input features, in the order the forest model expects.
PREDICTORS = ("amount_mean", "avg_momentum", "max_velocity")

# Recency, frequency and monetary value. They define the proxy label, so using them as predictors
# would cause target leakage.
RFM = ("recency_days", "txn_count", "amount_sum")

# Scoring request fields, in the order used in error lists and audit rows.
REQUEST_FIELDS = ("amount_mean", "max_velocity", "avg_momentum", "threshold")

WINDOW_DAYS = 30
DEFAULT_THRESHOLD = 0.5
DEFAULT_SEED = 42

# Decimal places for probabilities and contributions in responses and the audit trail.
SERVING_DECIMAL_PLACES = 4
