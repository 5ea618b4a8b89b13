"""Strict parsing and validation of raw JSON scoring requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.functions.structs import expand_struct
from walletscore.vocabulary import DEFAULT_THRESHOLD, REQUEST_FIELDS

_JSON_NUMBER = r"\A *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
_FLAT_JSON_OBJECT = r"\A\s*\{[^}]*+\}\s*\z"

UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = UNLIMITED_JSON_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Well below the parser's key length limit, which is not configurable.
_MAX_KEY_LENGTH = 10_000
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_STRING = rf'"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH}}}+"'
_NEXT_LONG_KEY = rf'\G((?:[^"]++|{_STRING}(?!\s*:)|{_SHORT_STRING})*+)({_STRING})'


def _preprocess_body(body: Column) -> Column:
    """Insert the default threshold as the first member and rewrite oversized keys as values.

    Neither step affects validity. An explicit threshold appears later and overrides the default.
    """
    rewritten = F.regexp_replace(body, _NEXT_LONG_KEY, '$1"":$2,""')
    parsable = F.when(F.octet_length(body) > _MAX_KEY_LENGTH, rewritten).otherwise(body)
    return F.regexp_replace(
        parsable, r'\A\s*+\{(?=\s*")', f'$0"threshold":{DEFAULT_THRESHOLD},'
    )


def _parse_request_fields(body: Column) -> Column:
    """Parse each field's last occurrence as a string; null unless the body is one JSON object.

    Spark ignores trailing content after the first value. A body is exactly one value only if it
    parses both as an object member and as an array's only element. Most bodies skip the second
    parse because they are flat objects that end at their only closing brace.
    """
    fields_ddl = ", ".join(f"{field} string" for field in REQUEST_FIELDS)
    parsed = F.from_json(
        F.concat(F.lit('{"members":'), _preprocess_body(body), F.lit("}")),
        f"members struct<{fields_ddl}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    array_json = F.concat(F.lit("["), _preprocess_body(body), F.lit("]"))
    elements = F.from_json(array_json, "array<struct<>>", _STRICT_JSON_OPTIONS)
    return F.when(body.rlike(_FLAT_JSON_OBJECT) | (F.array_size(elements) == 1), parsed)


def _build_valid_number_expr(field: str) -> str:
    """Build SQL that casts a field to double, yielding null if non-numeric or out of range."""
    number = f"try_cast(members.{field} AS double)"
    is_number = f"members.{field} RLIKE r'{_JSON_NUMBER}'"
    if field != "threshold":
        return (
            f"CASE WHEN {is_number} AND abs({number}) < double('inf') THEN {number} END"
        )
    return f"""CASE
        WHEN NOT contains(body, '"') THEN {DEFAULT_THRESHOLD}D
        WHEN {is_number} AND {number} BETWEEN 0 AND 1 THEN {number}
    END"""


def validate_bodies(requests_df: DataFrame) -> DataFrame:
    """Validate each JSON ``body``, adding ``accepted``, ``errors`` and the four typed fields.

    A field may be a JSON number or a numeric string. The predictors are required; a missing
    threshold uses the default, but an explicit null is an error. ``errors`` lists every invalid
    field, or is ``body`` if the body is not a single strict JSON object. Typed fields are null for
    rejected requests, and ``body`` is null for accepted ones. Supports streaming DataFrames.
    """
    passthrough_columns = [name for name in requests_df.columns if name != "body"]
    casts = ", ".join(
        f"{_build_valid_number_expr(field)} AS valid_{field}"
        for field in REQUEST_FIELDS
    )
    invalid = ", ".join(
        f"if(valid_{field} IS NULL, '{field}', NULL)" for field in REQUEST_FIELDS
    )
    errors_expr = f"""CASE
        WHEN members IS NULL OR corrupt IS NOT NULL THEN 'body'
        ELSE nullif(concat_ws(',', {invalid}), '')
    END"""
    return (
        requests_df.select("*", expand_struct(_parse_request_fields(F.col("body"))))
        .select("*", expand_struct(F.expr(f"struct({casts})")))
        .withColumn("errors", F.expr(errors_expr))
        .selectExpr(
            *passthrough_columns,
            "errors IS NULL AS accepted",
            "errors",
            *(
                f"if(errors IS NULL, valid_{field}, NULL) AS {field}"
                for field in REQUEST_FIELDS
            ),
            "if(errors IS NULL, NULL, body) AS body",
        )
    )


def validate_and_deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Run ``validate_bodies`` and then deduplicate, so accepted bodies are never shuffled."""
    return validate_bodies(requests_df).distinct()


def accepted_requests(validated_df: DataFrame) -> DataFrame:
    """Return the valid requests as typed rows ready for scoring."""
    return validated_df.filter("accepted").drop("accepted", "errors", "body")


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests with their raw body and validation errors."""
    return validated_df.filter("NOT accepted").select(
        "request_id", "received_at", "body", "errors"
    )
