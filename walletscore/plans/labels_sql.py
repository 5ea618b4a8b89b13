"""DuckDB SQL for the analyses that apply stored labelers."""

from walletscore.plans.book_sql import (
    ACCOUNTS_WITH_FEATURES,
    ACCOUNTS_WITH_RFM,
    COUNT_AND_SUM,
    LABELLED_ACCOUNTS,
    MONTH_STARTS,
    DEDUPLICATED_ROWS,
    recency_days,
)


def _build_zscore_expr(column: str) -> str:
    return f"({column} - avg({column}) OVER ()) / coalesce(nullif(stddev_pop({column}) OVER (), 0), 1)"


STANDARDIZE_RFM = f"""
WITH {ACCOUNTS_WITH_RFM}
SELECT *, {_build_zscore_expr("recency_days")} AS z_recency, {_build_zscore_expr("txn_count")} AS z_count,
    {_build_zscore_expr("amount_sum")} AS z_sum
FROM accounts"""

PROXY_RISK_LABEL = f"""
WITH {ACCOUNTS_WITH_RFM}, {LABELLED_ACCOUNTS}
SELECT * EXCLUDE (high_risk_cluster) FROM labelled"""

LEAKAGE_FREE_DATASET = f"""
WITH {ACCOUNTS_WITH_FEATURES}, {LABELLED_ACCOUNTS}
SELECT account_id, amount_mean, avg_momentum, max_velocity::DOUBLE AS max_velocity, is_high_risk
FROM labelled WHERE amount_mean IS NOT NULL AND avg_momentum IS NOT NULL"""

HIGH_RISK_CLUSTER = f"""
WITH {ACCOUNTS_WITH_RFM}, {LABELLED_ACCOUNTS}
SELECT labeler_id, cluster, count(*) AS accounts, avg(recency_days) AS mean_recency,
    avg(txn_count) AS mean_count, avg(amount_sum) AS mean_sum,
    row_number() OVER (PARTITION BY labeler_id ORDER BY mean_count, cluster) = 1 AS is_least_active,
    is_high_risk = 1 AS is_stored_high_risk
FROM clustered GROUP BY labeler_id, cluster, is_high_risk"""

LABEL_STABILITY = f"""
WITH {ACCOUNTS_WITH_RFM}, {LABELLED_ACCOUNTS},
pairs AS (
    SELECT labeler_id AS labeler_a, lead(labeler_id) OVER (ORDER BY labeler_id) AS labeler_b
    FROM labelers QUALIFY labeler_b IS NOT NULL
)
SELECT labeler_a, labeler_b,
    count(*) FILTER (a.is_high_risk = 0 AND b.is_high_risk = 0) AS both_low,
    count(*) FILTER (a.is_high_risk = 1 AND b.is_high_risk = 1) AS both_high,
    count(*) FILTER (a.is_high_risk = 0 AND b.is_high_risk = 1) AS low_to_high,
    count(*) FILTER (a.is_high_risk = 1 AND b.is_high_risk = 0) AS high_to_low,
    avg((a.is_high_risk = b.is_high_risk)::INT) AS agreement
FROM pairs LEFT JOIN clustered a ON a.labeler_id = labeler_a
    LEFT JOIN clustered b ON b.labeler_id = labeler_b AND b.account_id = a.account_id
GROUP BY ALL"""

MONTHLY_LABEL_MIGRATION = f"""
WITH {DEDUPLICATED_ROWS}, {MONTH_STARTS},
accounts AS (
    SELECT account_id, cutoff, {recency_days("cutoff")}, {COUNT_AND_SUM}
    FROM used JOIN cutoffs ON micros < epoch_us(cutoff) GROUP BY account_id, cutoff
), {LABELLED_ACCOUNTS},
states AS (SELECT account_id, cutoff, if(is_high_risk = 1, 'high', 'low') AS state FROM labelled),
moves AS (
    SELECT later.cutoff, coalesce(earlier.state, 'new') AS from_state, later.state AS to_state,
        count(*) AS accounts
    FROM states later LEFT JOIN states earlier
        ON earlier.account_id = later.account_id AND earlier.cutoff + to_months(1) = later.cutoff
    WHERE later.cutoff > DATE '2024-08-01' GROUP BY ALL
)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY cutoff, from_state) AS share FROM moves"""

RISK_SEGMENT_REPORT = f"""
WITH {ACCOUNTS_WITH_FEATURES}, {LABELLED_ACCOUNTS}
SELECT is_high_risk, count(*) AS accounts, count(*) / (SELECT count(*) FROM labelled) AS share,
    avg(max_velocity) AS mean_velocity, median(max_velocity::DOUBLE) AS median_velocity,
    avg(avg_momentum) AS mean_momentum, median(avg_momentum) AS median_momentum,
    count(*) FILTER (account_id IN (SELECT account_id FROM txn_log WHERE fraud_result = 1))
        AS fraud_accounts
FROM labelled GROUP BY is_high_risk"""

CUSTOMER_RISK_EXPOSURE = f"""
WITH {ACCOUNTS_WITH_RFM}, {LABELLED_ACCOUNTS}
SELECT customer_id, count(DISTINCT account_id) AS accounts,
    count(DISTINCT account_id) FILTER (is_high_risk = 1) AS high_risk_accounts, count(*) AS txns,
    count(*) FILTER (is_high_risk = 1) / count(*) AS high_risk_txn_share
FROM txn_log LEFT JOIN labelled USING (account_id)
WHERE customer_id IS NOT NULL AND account_id IS NOT NULL GROUP BY customer_id"""
