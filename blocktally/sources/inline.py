"""Lookup tables built from in-memory data supplied by the caller."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def alias_table(spark: SparkSession, aliases: Mapping[str, str]) -> DataFrame:
    """Create an `aliases` table from a mapping of registry description to organisation."""
    columns = {"description": aliases.keys(), "alias_org": aliases.values()}
    table = pa.table(
        {name: pa.array(list(values), pa.string()) for name, values in columns.items()}
    )
    return spark.createDataFrame(table)
