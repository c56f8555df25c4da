"""The run-parameter table: ``(Field, FieldValue)`` text pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfacts.warehouse.tables import Warehouse

PARAMETER_TABLE = "run_parameters"


def read_parameters(params: DataFrame) -> DataFrame:
    """Clean pairs: NULL keys dropped, both sides trimmed, NULL values as ``''``."""
    return params.where(F.col("Field").isNotNull()).select(
        F.trim(F.col("Field")).alias("Field"),
        F.coalesce(F.trim(F.col("FieldValue")), F.lit("")).alias("FieldValue"),
    )


def write_parameters(wh: Warehouse, pairs: DataFrame, table: str = PARAMETER_TABLE) -> DataFrame:
    """Replace the unpartitioned parameter table with ``pairs``; return it read back."""
    stored = wh.overwrite(pairs.select("Field", "FieldValue"), table, partitioned=False)
    return read_parameters(stored)
