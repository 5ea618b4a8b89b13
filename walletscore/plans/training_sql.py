"""DuckDB SQL for class weighting, the only training step without randomness."""

from walletscore.plans.book_sql import HOLDOUT

BALANCED_CLASS_WEIGHTS = f"""
SELECT account_id, is_high_risk,
    count(*) OVER () / count(DISTINCT is_high_risk) OVER ()
        / count(*) OVER (PARTITION BY is_high_risk) AS weight
FROM ({HOLDOUT})"""
