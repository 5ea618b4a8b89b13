"""Read CSV deliveries of transactions and parse them with strict type validation.

Spark's CSV reader silently repairs malformed quoting and discards the raw line. A lender must
return invalid lines to the sender, so deliveries are read as text and validated before ``from_csv``
splits them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.functions.structs import expand_struct
from walletscore.sources.tables import SCHEMAS, TRANSACTION_COLUMNS, TRANSACTION_TYPES

# Source column names in the CSV header, in the same order as the transaction log columns.
HEADER = (
    "TransactionId",
    "AccountId",
    "CustomerId",
    "Amount",
    "Value",
    "TransactionStartTime",
    "ChannelId",
    "ProductCategory",
    "CurrencyCode",
    "CountryCode",
    "ProviderId",
    "PricingStrategy",
    "FraudResult",
)
HEADER_TO_COLUMN = dict(zip(HEADER, TRANSACTION_COLUMNS, strict=True))

NULL_TOKENS = ("", "NA", "NaN", "NULL", "null")
REQUIRED_COLUMNS = ("transaction_id", "ts")
REJECTED_LINE_SCHEMA = f"{SCHEMAS['txn_feed']}, reason string"

# Possessive quantifiers keep matching iterative, avoiding a stack overflow on long text fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{{len(HEADER) - 1}}}\z"

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+\.[0-9]+\z"
_MONEY = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
_LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_NUMBER_FORMATS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "decimal(18,2)": _MONEY,
    "double": _MONEY,
}

_CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}
_FOLDER_PREFIX = "file-"


def restore_delivery_files(feed: DataFrame, output_dir: str) -> None:
    """Write archived lines back out as CSV text, partitioned by source file."""
    # The prefix stops partition type inference from reading a name such as 001 as a number.
    lines = feed.selectExpr(
        f"'{_FOLDER_PREFIX}' || url_encode(file_name) AS delivery", "line"
    )
    # Rebalancing colocates each file's lines but splits files that are too large for one task.
    lines.hint("rebalance", "delivery").write.partitionBy("delivery").text(output_dir)


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with headers as raw text, returning ``file_name`` and ``line`` per line.

    ``path`` is a file, a directory of files, or a directory written by ``restore_delivery_files``.
    """
    lines = spark.read.schema("line string").text(path, lineSep="\n")
    if "delivery" in lines.columns:
        file_name = (
            f"url_decode(substr(delivery, {len(_FOLDER_PREFIX) + 1})) AS file_name"
        )
        return lines.selectExpr(file_name, "line")
    # Spark URI-encodes the file name but leaves plus signs literal, so escape them before decoding.
    file_name = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    return lines.selectExpr(file_name, r"trim(TRAILING '\r' FROM line) AS line")


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines; add ``well_formed`` and a string column per header name.

    A line is well formed if it has 13 fields, each either free of quotes or fully quoted. Null
    tokens and all fields of malformed lines become null.
    """
    schema = ", ".join(f"{name} string" for name in HEADER)
    records = lines.filter(f"line != '' AND NOT startswith(line, '{HEADER[0]},')")
    flagged_df = records.withColumn("well_formed", F.col("line").rlike(_RECORD))
    fields = F.when(F.col("well_formed"), F.from_csv("line", schema, _CSV_OPTIONS))
    return flagged_df.select("*", expand_struct(fields)).selectExpr(
        *flagged_df.columns,
        *(f"if({name} IN {NULL_TOKENS}, NULL, {name}) {name}" for name in HEADER),
    )


def _build_cast_expr(column: str, data_type: str) -> str:
    """Build SQL that casts a string column to ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return column
    if data_type == "timestamp":
        return rf"""CASE
            WHEN {column} RLIKE r'{_LOCAL_TIME}(Z|[+-]\d\d:\d\d)\z' THEN try_cast({column} AS timestamp)
            WHEN {column} RLIKE r'{_LOCAL_TIME}\z' THEN try_cast({column} || 'Z' AS timestamp)
        END"""
    cast_expr = f"try_cast({column} AS {data_type})"
    is_valid = f"{column} RLIKE r'{_NUMBER_FORMATS[data_type]}'"
    if data_type == "double":
        is_valid += f" AND abs({cast_expr}) < double('inf')"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END"


def _build_rejection_reason() -> Column:
    when_clauses = ["WHEN NOT well_formed THEN 'shape'"]
    for source, target in HEADER_TO_COLUMN.items():
        expects_value = (
            "true" if target in REQUIRED_COLUMNS else f"{source} IS NOT NULL"
        )
        when_clauses.append(
            f"WHEN typed.{target} IS NULL AND {expects_value} THEN '{target}'"
        )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each record, adding the 13 typed transaction columns and a rejection ``reason``.

    ``reason`` is null for valid lines and ``shape`` for malformed ones. Otherwise it names the
    leftmost column that is required but missing or fails type validation. Also supports streaming.
    """
    cast_exprs = ", ".join(
        f"{_build_cast_expr(source, TRANSACTION_TYPES[target])} AS {target}"
        for source, target in HEADER_TO_COLUMN.items()
    )
    return (
        split_lines(lines)
        .selectExpr("*", f"explode(array(struct({cast_exprs}))) AS typed")
        .select(*lines.columns, "typed.*", _build_rejection_reason().alias("reason"))
    )


def filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed transactions with their source metadata."""
    return parsed_df.filter("reason IS NULL").drop("line", "reason")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").drop(*TRANSACTION_COLUMNS)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count values by type per file and column, and report the type a reader would infer.

    A single non-numeric value makes a column a string, and a single null widens integers to
    doubles. The counts show the sender how many dirty values caused the change.
    """
    field_type_expr = f"""CASE
        WHEN field IS NULL THEN 0
        WHEN field RLIKE r'{_INTEGER}' THEN 1
        WHEN field RLIKE r'{_DECIMAL}' THEN 2
        ELSE 3
    END"""
    count_columns = ("null_fields", "integer_fields", "decimal_fields", "text_fields")
    inferred_type_expr = """CASE
        WHEN text_fields > 0 THEN 'string'
        WHEN decimal_fields + null_fields > 0 THEN 'double'
        ELSE 'bigint'
    END"""
    return (
        split_lines(lines.select("file_name", "line"))
        .filter("well_formed")
        .select("file_name", F.posexplode(F.array(*HEADER)).alias("position", "field"))
        .selectExpr(
            "file_name", "position + 1 AS column_no", f"{field_type_expr} AS kind"
        )
        .groupBy("file_name", "column_no")
        .agg(
            *(
                F.expr(f"count_if(kind = {code}) AS {name}")
                for code, name in enumerate(count_columns)
            )
        )
        .withColumn("inferred_type", F.expr(inferred_type_expr))
    )
