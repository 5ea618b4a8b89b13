"""DuckDB SQL for ingesting and upserting the CSV deliveries."""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

# Split each record into 13 unquoted ``fields`` and convert null tokens to NULL.
_RECORDS = f"""
records AS (
    SELECT *, regexp_full_match(line || ',', '({_FIELD},){{13}}') AS well_formed,
        [if(text IN ('', 'NA', 'NaN', 'NULL', 'null'), NULL, text) FOR text IN [
            if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line || ',', '{_FIELD},', 1)
        ]] AS fields
    FROM txn_feed WHERE line != '' AND NOT starts_with(line, 'TransactionId,')
)"""


def _number(position: int, data_type: str) -> str:
    pattern = "-?[0-9]+" if "INT" in data_type else r"-?[0-9]+(\.[0-9]{1,2})?"
    cast_expr = f"try_cast(fields[{position}] AS {data_type})"
    is_valid = f"regexp_full_match(fields[{position}], '{pattern}') AND isfinite({cast_expr}::DOUBLE)"
    return f"if({is_valid}, {cast_expr}, NULL)"


_LOCAL = r"\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_OFFSET_MINUTES = f"""if(
    regexp_full_match(fields[6], '{_LOCAL}{_OFFSET}'),
    if(fields[6][-6] = '-', -1, 1) * (60 * fields[6][-5:-4]::INT + fields[6][-2:]::INT), 0)"""
_TIME = f"""if(
    regexp_full_match(fields[6], '{_LOCAL}(Z|{_OFFSET})?') AND fields[6][:4] != '0000',
    timezone('UTC', try_cast(regexp_extract(fields[6], '{_LOCAL}') AS TIMESTAMP)
        - to_minutes({_OFFSET_MINUTES})), NULL)"""

TRANSACTION = """transaction_id, account_id, customer_id, amount, value, ts, channel_id,
    product_category, currency_code, country_code, provider_id, pricing_strategy, fraud_result"""

PARSED_LINES = f"""{_RECORDS},
typed AS (
    SELECT *, {_number(1, "BIGINT")} AS transaction_id, {_number(2, "BIGINT")} AS account_id,
        {_number(3, "BIGINT")} AS customer_id, {_number(4, "DECIMAL(18,2)")} AS amount,
        {_number(5, "DOUBLE")} AS value, {_TIME} AS ts, fields[7] AS channel_id,
        fields[8] AS product_category, fields[9] AS currency_code,
        {_number(10, "INT")} AS country_code, fields[11] AS provider_id,
        {_number(12, "INT")} AS pricing_strategy, {_number(13, "INT")} AS fraud_result
    FROM records
),
parsed AS MATERIALIZED (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'shape'
        WHEN transaction_id IS NULL THEN 'transaction_id'
        WHEN account_id IS NULL AND fields[2] IS NOT NULL THEN 'account_id'
        WHEN customer_id IS NULL AND fields[3] IS NOT NULL THEN 'customer_id'
        WHEN amount IS NULL AND fields[4] IS NOT NULL THEN 'amount'
        WHEN value IS NULL AND fields[5] IS NOT NULL THEN 'value'
        WHEN ts IS NULL THEN 'ts'
        WHEN country_code IS NULL AND fields[10] IS NOT NULL THEN 'country_code'
        WHEN pricing_strategy IS NULL AND fields[12] IS NOT NULL THEN 'pricing_strategy'
        WHEN fraud_result IS NULL AND fields[13] IS NOT NULL THEN 'fraud_result'
    END AS reason
    FROM typed
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS deliveries
    FROM parsed WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY delivered_at DESC, line_id DESC
    ) = 1
)"""

TXN_CSV_INGEST = f"""
WITH {PARSED_LINES} SELECT file_name, {TRANSACTION} FROM parsed WHERE reason IS NULL"""

TXN_CSV_REJECTS = f"""
WITH {PARSED_LINES}
SELECT line_id, file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""

CSV_TYPE_INFERENCE = rf"""
WITH {_RECORDS},
cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS field
    FROM records WHERE well_formed
)
SELECT file_name, column_no, count(*) - count(field) AS null_fields,
    count(*) FILTER (regexp_full_match(field, '-?[0-9]+')) AS integer_fields,
    count(*) FILTER (regexp_full_match(field, '-?[0-9]+\.[0-9]+')) AS decimal_fields,
    count(field) - integer_fields - decimal_fields AS text_fields,
    CASE WHEN text_fields > 0 THEN 'string' WHEN integer_fields < count(*) THEN 'double'
        ELSE 'bigint' END AS inferred_type
FROM cells GROUP BY file_name, column_no"""

TXN_FEED_UPSERT = f"""
WITH {PARSED_LINES},
stored AS (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM txn_log)
SELECT {TRANSACTION}, 'kept' AS origin FROM stored ANTI JOIN winners USING (transaction_id)
UNION ALL SELECT {TRANSACTION}, 'updated' FROM winners SEMI JOIN stored USING (transaction_id)
UNION ALL SELECT {TRANSACTION}, 'inserted' FROM winners ANTI JOIN stored USING (transaction_id)"""

TIME_ORDERED_LOG = """
SELECT row_number() OVER (
        ORDER BY ts NULLS LAST, transaction_id NULLS LAST, account_id NULLS LAST, amount NULLS LAST
    ) AS row_no, ts, transaction_id, account_id, amount
FROM txn_log"""
