"""DuckDB SQL for the window and account features."""

from walletscore.plans.book_sql import (
    ACCOUNTS_WITH_FEATURES,
    COUNT_AND_SUM,
    DAY,
    MONTH_STARTS,
    PREDICTOR_AGGREGATES,
    DEDUPLICATED_ROWS,
    WINDOWED_ROWS,
    recency_days,
    build_window_query,
)

TRAILING_WINDOW_FEATURES = f"""
WITH {WINDOWED_ROWS}
SELECT transaction_id, account_id, ts, amount,
    momentum::DOUBLE AS spending_momentum_30d, velocity AS txn_velocity_30d
FROM windowed
UNION ALL
SELECT transaction_id, account_id, ts, amount, NULL, NULL
FROM txn_log WHERE account_id IS NULL AND ts IS NOT NULL"""

ACCOUNT_FEATURES = f"WITH {ACCOUNTS_WITH_FEATURES} SELECT * FROM accounts"

ACCOUNT_FEATURES_BY_WIDTH = f"""
WITH {DEDUPLICATED_ROWS},
widths AS (
    SELECT 7 AS window_days, * FROM ({build_window_query(7)})
    UNION ALL SELECT 30, * FROM ({build_window_query(30)})
    UNION ALL SELECT 90, * FROM ({build_window_query(90)})
)
SELECT account_id, window_days,
    sum(momentum)::DOUBLE / nullif(count(momentum), 0) AS avg_momentum,
    max(velocity) AS max_velocity
FROM widths GROUP BY ALL"""

ACCOUNT_FEATURES_INCREMENTAL = f"""
WITH {ACCOUNTS_WITH_FEATURES},
loads AS (
    SELECT account_id, max(CASE
        WHEN loaded_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 0
        WHEN loaded_at < TIMESTAMPTZ '2025-06-16 00:00:00+00' THEN 1
        ELSE 2 END) AS last_load
    FROM used GROUP BY account_id
)
SELECT * FROM accounts JOIN loads USING (account_id)"""

MONTHLY_FEATURE_SNAPSHOTS = f"""
WITH {WINDOWED_ROWS}, {MONTH_STARTS}
SELECT account_id, cutoff, {COUNT_AND_SUM}, {PREDICTOR_AGGREGATES}, {recency_days("cutoff")}
FROM windowed JOIN cutoffs ON micros < epoch_us(cutoff)
GROUP BY account_id, cutoff"""

APPLICANT_FEATURES_AS_OF = f"""
WITH {WINDOWED_ROWS}
SELECT applicant_id, count(place) AS history_rows, {PREDICTOR_AGGREGATES}
FROM (SELECT applicant_id, account_id, applied_at FROM applicants) asked
    LEFT JOIN windowed ON windowed.account_id = asked.account_id AND ts <= applied_at
GROUP BY applicant_id"""

VELOCITY_SPIKES = f"""
WITH {DEDUPLICATED_ROWS},
priced AS (SELECT account_id, ts, micros FROM used WHERE amount IS NOT NULL),
counted AS (
    SELECT own.account_id, own.ts AS spike_ts,
        count(*) FILTER (other.micros > own.micros - 30 * {DAY}) AS velocity,
        count(*) FILTER (other.micros <= own.micros - 30 * {DAY}) AS previous_velocity
    FROM (SELECT DISTINCT * FROM priced) own JOIN priced other
        ON other.account_id = own.account_id
        AND other.micros <= own.micros AND other.micros > own.micros - 60 * {DAY}
    GROUP BY ALL
)
SELECT *, 100 * (velocity - previous_velocity) / previous_velocity AS rise_pct
FROM counted WHERE previous_velocity >= 1 AND velocity >= 4 * previous_velocity
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY rise_pct DESC, spike_ts) = 1"""
