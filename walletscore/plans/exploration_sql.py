"""DuckDB SQL for exact profiling of the transaction log."""

from walletscore.plans.book_sql import AS_OF, recency_days

_NUMERIC = ["amount", "value", "country_code", "pricing_strategy", "fraud_result"]
_CATEGORICAL = [
    "channel_id",
    "product_category",
    "currency_code",
    "country_code",
    "provider_id",
    "pricing_strategy",
    "fraud_result",
]
_IS_MONETARY_COLUMN = "column_name IN ('amount', 'value')"

# Unpivot to one row per log row and numeric column; ``x`` is null for non-finite values. An empty
# log is treated as a single all-null row so that every column is still reported.
_NUMERIC_CTES = f"""
numbers AS MATERIALIZED (
    SELECT * REPLACE (if(isfinite(x), x, NULL) AS x) FROM (
        SELECT row_no, transaction_id, account_id, ts, unnest({_NUMERIC}) AS column_name,
            unnest([{", ".join(f"{name}::DOUBLE" for name in _NUMERIC)}]) AS x
        FROM (SELECT *, row_number() OVER () AS row_no FROM range(1) LEFT JOIN txn_log ON true)
    )
),
summary AS (
    SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM numbers GROUP BY column_name
),
fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers JOIN summary USING (column_name)
)"""

_CATEGORIES_CTE = f"""
categories AS (
    SELECT fraud_result, unnest({_CATEGORICAL}) AS column_name,
        unnest([{", ".join(f"{name}::VARCHAR" for name in _CATEGORICAL)}]) AS category
    FROM txn_log
)"""

TABLE_OVERVIEW = """
WITH filled AS (
    UNPIVOT (
        SELECT count(COLUMNS(*))
        FROM (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM txn_log)
    ) ON COLUMNS(*) INTO NAME column_name VALUE non_missing
),
layout AS (
    SELECT name AS column_name, cid + 1 AS column_no, CASE type
        WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(type) END AS data_type
    FROM pragma_table_info('txn_log')
)
SELECT column_name, column_no, data_type, data_type NOT IN ('string', 'timestamp') AS is_numeric,
    non_missing, (SELECT count(*) FROM txn_log) AS total_rows,
    (count(*) OVER ())::INT AS total_columns
FROM layout JOIN filled USING (column_name)"""

MISSING_REPORT = f"""
SELECT column_name, total_rows - non_missing AS missing_count,
    round_even(10000 * missing_count / total_rows, 0) / 100 AS missing_pct
FROM ({TABLE_OVERVIEW}) WHERE missing_count > 0"""

PREVIEW_ROWS = """
SELECT (row_number() OVER (
        ORDER BY loaded_at, ts NULLS LAST, transaction_id NULLS LAST, account_id NULLS LAST,
            amount NULLS LAST
    ))::INT AS row_no, loaded_at, ts, transaction_id, account_id, amount
FROM txn_log QUALIFY row_no <= 5"""

NUMERIC_DESCRIBE = f"WITH {_NUMERIC_CTES} SELECT * FROM summary"

SKEW_KURTOSIS = f"""
WITH {_NUMERIC_CTES},
moments AS (
    SELECT column_name, count(x) AS n, min(x) = max(x) AS constant, avg((x - mean) ** 2) AS m2,
        avg((x - mean) ** 3) AS m3, avg((x - mean) ** 4) AS m4
    FROM fenced GROUP BY column_name
),
shapes AS (
    SELECT column_name, n AS n_values,
        CASE WHEN n < 3 THEN NULL WHEN constant THEN 0
            ELSE m3 / m2 ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
        CASE WHEN n < 4 THEN NULL WHEN constant THEN 0
            ELSE ((n + 1) * (m4 / m2 ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
    FROM moments
)
SELECT *, (row_number() OVER (ORDER BY skewness DESC NULLS LAST, column_name))::INT AS skew_rank
FROM shapes"""


def _build_histogram_query(value_expr: str) -> str:
    return f"""
WITH {_NUMERIC_CTES},
scaled AS (SELECT column_name, {value_expr} AS y FROM fenced WHERE {_IS_MONETARY_COLUMN} AND x IS NOT NULL),
ranges AS (
    SELECT column_name, if(min(y) = max(y), 0.5, 0) AS margin, min(y) - margin AS low,
        max(y) + margin AS high
    FROM scaled GROUP BY column_name
),
bins AS (
    SELECT column_name, bin::INT AS bin, low + (high - low) * (bin - 1) / 50 AS bin_low,
        low + (high - low) * bin / 50 AS bin_high
    FROM (SELECT *, unnest(range(1, 51)) AS bin FROM ranges)
)
SELECT bins.*, count(y) AS n_values
FROM bins LEFT JOIN scaled
    ON scaled.column_name = bins.column_name AND y >= bin_low AND (y < bin_high OR bin = 50)
GROUP BY ALL"""


_SHIFTED_LOG = "ln(1 + (x - min_value) + 0.000001)"

AMOUNT_HISTOGRAM = _build_histogram_query("x")
SHIFTED_LOG_HISTOGRAM = _build_histogram_query(_SHIFTED_LOG)

SHIFTED_LOG = """
SELECT transaction_id, account_id, ts, ln(1 + (a - min(a) OVER ()) + 0.000001) AS log_amount,
    ln(1 + (v - min(v) OVER ()) + 0.000001) AS log_value
FROM (SELECT *, amount::DOUBLE AS a, if(isfinite(value), value, NULL) AS v FROM txn_log)"""

CORRELATION_MATRIX = f"""
WITH {_NUMERIC_CTES}
SELECT a.column_name AS col_a, b.column_name AS col_b, count(a.x + b.x) AS n_pairs,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS r
FROM numbers a JOIN numbers b USING (row_no) GROUP BY ALL"""

TOP_CORRELATIONS = f"""
WITH strengths AS (
    SELECT min([col_a, col_b]) AS pair, round(abs(r), 12) AS abs_r
    FROM ({CORRELATION_MATRIX}) GROUP BY abs_r
)
SELECT (row_number() OVER (ORDER BY abs_r DESC NULLS LAST))::INT AS corr_rank,
    pair[1] AS col_a, pair[2] AS col_b, abs_r
FROM strengths QUALIFY corr_rank <= 20"""

TOP_VALUE_COUNTS = f"""
WITH {_CATEGORIES_CTE}
SELECT column_name, (row_number() OVER (
        PARTITION BY column_name ORDER BY count(*) DESC, category NULLS LAST
    ))::INT AS value_rank, category, count(*) AS n_rows
FROM categories GROUP BY column_name, category QUALIFY value_rank <= 20"""

BOXPLOT_STATS = f"""
WITH {_NUMERIC_CTES}
SELECT column_name, q1, median, q3, lower_fence, upper_fence,
    least(min(x) FILTER (x >= lower_fence), q1) AS lower_whisker,
    greatest(max(x) FILTER (x <= upper_fence), q3) AS upper_whisker,
    count(*) FILTER (x < lower_fence OR x > upper_fence) AS outliers
FROM fenced WHERE {_IS_MONETARY_COLUMN} GROUP BY column_name, q1, median, q3, lower_fence, upper_fence"""

IQR_OUTLIERS = f"""
WITH {_NUMERIC_CTES}
SELECT column_name, transaction_id, account_id, ts, x AS outlier_value,
    if(x < lower_fence, 'low', 'high') AS side, lower_fence, upper_fence
FROM fenced WHERE {_IS_MONETARY_COLUMN} AND (x < lower_fence OR x > upper_fence)"""

LOG_PROFILE_REPORT = f"""
SELECT column_name, total_rows, total_rows - non_missing AS missing, mean, std, median, skewness,
    outliers, category AS top_value, n_rows AS top_count
FROM ({TABLE_OVERVIEW})
    LEFT JOIN ({NUMERIC_DESCRIBE}) USING (column_name)
    LEFT JOIN ({SKEW_KURTOSIS}) USING (column_name)
    LEFT JOIN (SELECT column_name, outliers FROM ({BOXPLOT_STATS})) USING (column_name)
    LEFT JOIN (SELECT * FROM ({TOP_VALUE_COUNTS}) WHERE value_rank = 1) USING (column_name)"""

CUSTOMER_SUMMARY = f"""
SELECT account_id, coalesce(sum(amount), 0)::DOUBLE AS amount_sum, avg(amount) AS amount_mean,
    stddev_samp(amount) AS amount_std,
    coalesce(sum(value) FILTER (isfinite(value)), 0) AS value_sum,
    avg(value) FILTER (isfinite(value)) AS value_mean,
    count(transaction_id) AS transaction_id_count, max(fraud_result) AS fraud_result_max,
    max(ts) AS last_txn, {recency_days(AS_OF)}
FROM txn_log WHERE account_id IS NOT NULL GROUP BY account_id"""

FRAUD_RATE_BY_CATEGORY = f"""
WITH {_CATEGORIES_CTE}
SELECT column_name, category, count(*) AS txns, count(*) FILTER (fraud_result = 1) AS frauds,
    frauds / txns AS fraud_rate,
    fraud_rate / (SELECT nullif(avg(fraud_result), 0) FROM txn_log WHERE fraud_result IN (0, 1))
        AS lift
FROM categories
WHERE fraud_result IN (0, 1) AND category IS NOT NULL
    AND column_name IN ('channel_id', 'product_category', 'provider_id', 'pricing_strategy')
GROUP BY column_name, category"""

ACCOUNT_WARNING_FLAGS = """
WITH marked AS (
    SELECT account_id, fraud_result, value,
        quantile_cont(if(isfinite(value), value, NULL), 0.25) OVER () AS q1,
        quantile_cont(if(isfinite(value), value, NULL), 0.75) OVER () AS q3,
        channel_id IS NOT NULL AND 100 * count(*) OVER (PARTITION BY channel_id) < count(*) OVER ()
            AS is_rare
    FROM txn_log
)
SELECT account_id, count(*) AS txns, count(*) FILTER (fraud_result = 1) AS fraud_txns,
    count(*) FILTER (
        isfinite(value) AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
    ) AS outlier_txns,
    count(*) FILTER (is_rare) AS rare_channel_txns,
    (fraud_txns > 0)::INT + (outlier_txns > 0)::INT + (rare_channel_txns > 0)::INT AS warnings
FROM marked WHERE account_id IS NOT NULL GROUP BY account_id"""

REPEATED_TXN_REPORT = """
SELECT transaction_id, count(*) AS n_rows,
    count(DISTINCT row(
        account_id, customer_id, amount, if(isnan(value), NULL, value), ts, channel_id,
        product_category, currency_code, country_code, provider_id, pricing_strategy, fraud_result
    )) AS variants,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM txn_log WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING n_rows > 1"""
