"""Helpers for building small test tables."""

from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from walletscore.sources.tables import SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_money(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table. Omitted trailing tuple fields and missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write the given lender tables to ``folder`` as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def leaf(weight_0: float, weight_1: float) -> list[dict]:
    return [{"weight_0": weight_0, "weight_1": weight_1}]


def split(
    feature: str, threshold: float, left: list[dict], right: list[dict]
) -> list[dict]:
    """Return the nodes of a tree whose root routes ``feature <= threshold`` to ``left``."""

    def shift_child_indices(nodes: list[dict], offset: int) -> list[dict]:
        return [
            node
            | {
                side: node[side] + offset
                for side in ("left_child", "right_child")
                if side in node
            }
            for node in nodes
        ]

    root = {
        "feature": feature,
        "split_value": threshold,
        "left_child": 1,
        "right_child": 1 + len(left),
    }
    root |= {
        weight: left[0][weight] + right[0][weight]
        for weight in ("weight_0", "weight_1")
    }
    return [
        root,
        *shift_child_indices(left, 1),
        *shift_child_indices(right, 1 + len(left)),
    ]


# Predicts 0.8 if amount_mean <= 100, otherwise 0.5 if max_velocity <= 2, otherwise 0.1.
SIMPLE_TREE = split(
    "amount_mean", 100, leaf(8, 32), split("max_velocity", 2, leaf(10, 10), leaf(36, 4))
)
