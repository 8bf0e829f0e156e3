"""Small projection helpers: conform to a layout, fill, stamp a batch time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.schemas import struct_of


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the columns of a declared layout, in its order."""
    schema: T.StructType = struct_of(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def fill_unknown(df: DataFrame, columns: list[str], label: str = "Unknown") -> DataFrame:
    """Replace null with ``label`` in the named text columns; empty text stays."""
    return df.fillna(label, subset=columns)


def stamp_batch(df: DataFrame, batch_timestamp: datetime, column: str = "batch_timestamp") -> DataFrame:
    """Add one constant batch time to every row."""
    return df.withColumn(column, F.lit(batch_timestamp).cast("timestamp"))
