"""Helpers for building small input tables from row tuples."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from blocktally.sources.schemas import SCHEMAS

END = datetime(2024, 1, 21, 8)
NOON = datetime(2024, 1, 20, 12)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
}
_ids = count(1)


def delivery(
    key: str | None, inserted_at=NOON, arrived_at=None, block_number=None
) -> tuple:
    """Build a deliveries row with a unique ID. Naive timestamps are treated as UTC."""
    return (
        next(_ids),
        key,
        inserted_at,
        arrived_at or inserted_at or NOON,
        block_number,
    )


def make_deliveries(counts_by_key: dict, inserted_at=NOON) -> list[tuple]:
    """Build the given number of delivery rows for each builder key."""
    return [
        delivery(key, inserted_at) for key, n in counts_by_key.items() for _ in range(n)
    ]


def make_arrow_table(schema_spec: str, rows: list[tuple]) -> pa.Table:
    """`columns` is an input table's name or like 'key string, n int'. Short rows end in nulls."""
    types = SCHEMAS.get(schema_spec) or dict(
        column.split() for column in schema_spec.split(",")
    )
    schema = pa.schema((name, _TYPES[dtype]) for name, dtype in types.items())
    return pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema)


def make_df(spark: SparkSession, schema_spec: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema_spec, rows))


def add_file(folder: Path | str, table: str, rows: list[tuple]) -> None:
    """Append rows to a table as a single Parquet file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), table_dir / f"part-{next(_ids)}.parquet"
    )


def write_tables(folder: Path, n_files: int = 1, **tables: list[tuple]) -> str:
    """Write all input tables to a folder. Omitted tables are written empty."""
    for table in SCHEMAS:
        for i in range(n_files):
            add_file(folder, table, tables.get(table, [])[i::n_files])
    return str(folder)
