"""DuckDB SQL for the final output tables of the transaction streams."""

from walletscore.plans.book_sql import (
    ACCOUNTS_WITH_FEATURES,
    ACCOUNTS_WITH_RFM,
    LABELLED_ACCOUNTS,
    build_scoring_ctes,
    round_for_serving,
)
from walletscore.plans.decisions_sql import LOG_TO_DECISIONS, ROUNDED_PREDICTORS
from walletscore.plans.features_sql import TRAILING_WINDOW_FEATURES
from walletscore.plans.ingest_sql import PARSED_LINES, TRANSACTION

STREAM_TXN_INGEST = (
    f"WITH {PARSED_LINES} SELECT {TRANSACTION}, file_name, deliveries FROM winners"
)

STREAM_WINDOW_FEATURES = (
    f"SELECT * FROM ({TRAILING_WINDOW_FEATURES}) WHERE account_id IS NOT NULL"
)

STREAM_RISK_LABELS = f"""
WITH {ACCOUNTS_WITH_RFM}, {LABELLED_ACCOUNTS}
SELECT account_id, last_txn, recency_days, txn_count, amount_sum, cluster, is_high_risk
FROM labelled
    JOIN (SELECT account_id, max(ts) AS last_txn FROM used GROUP BY ALL) USING (account_id)"""

STREAM_ACCOUNT_RESCORING = f"""
WITH RECURSIVE {ACCOUNTS_WITH_FEATURES}, {build_scoring_ctes(ROUNDED_PREDICTORS)}
SELECT account_id, accounts.amount_mean, accounts.avg_momentum, accounts.max_velocity,
    {round_for_serving("scored.probability")} AS probability, (scored.probability >= 0.5)::INT AS is_high_risk
FROM accounts JOIN scored USING (account_id)"""

STREAM_DELIVERIES_TO_DECISIONS = f"""
WITH {PARSED_LINES},
files AS (SELECT file_name, max(delivered_at) AS arrived_at FROM txn_feed GROUP BY ALL),
last_lines AS (
    SELECT {TRANSACTION} FROM parsed JOIN files USING (file_name) WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY arrived_at DESC, file_name DESC, line_no DESC, line_id DESC
    ) = 1
),
txn_log AS (
    FROM main.txn_log ANTI JOIN last_lines USING (transaction_id) UNION ALL BY NAME FROM last_lines
),
counts AS (
    SELECT account_id, count(transaction_id) AS txn_count FROM txn_log WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM counts JOIN ({LOG_TO_DECISIONS}) USING (account_id)"""
