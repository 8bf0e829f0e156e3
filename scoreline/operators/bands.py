"""The fourteen credit-score bands and the band operators.

Bands are '000-050' (0..50, both ends inclusive), then '051-100' up to
'651-700'. Values outside 0..700 fall in no band.

Counting by band computes each row's band number with arithmetic and
aggregates on it, then joins the (at most fourteen) counts to the bands; the
range condition never becomes a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.scores import BAND_COUNT, BAND_WIDTH, band_index, band_label

BAND = "_band"


def score_bins(spark: SparkSession) -> DataFrame:
    """The bands as rows: ``_band`` (0..13), ``bin_name``, ``min``, ``max``."""
    k = F.col("id").cast("int")
    return spark.range(BAND_COUNT).select(
        k.alias(BAND),
        band_label(k).alias("bin_name"),
        F.when(k == 0, F.lit(0)).otherwise(k * BAND_WIDTH + 1).cast("int").alias("min"),
        (k * BAND_WIDTH + BAND_WIDTH).cast("int").alias("max"),
    )


def count_label(column_name: str) -> str:
    """Text naming a band count of ``column_name``, as the score distribution labels its measure."""
    return f"count('{column_name})"


def count_by_band(
    rows: DataFrame,
    value: Column | str,
    measure: Column | str,
    group_by: list[str] | None = None,
) -> DataFrame:
    """Zero-filled count of the non-null ``measure`` values per band of ``value``.

    Without ``group_by`` the result has exactly fourteen rows
    (``bin_name``, ``measure``). With ``group_by`` it has fourteen rows for
    every group that has at least one row in some band.
    """
    group_by = group_by or []
    v = F.col(value) if isinstance(value, str) else value
    m = F.col(measure) if isinstance(measure, str) else measure
    banded = rows.select(*group_by, band_index(v).alias(BAND), m.alias("_measure")).where(
        F.col(BAND).isNotNull()
    )
    counts = banded.groupBy(*group_by, BAND).agg(F.count("_measure").alias("measure"))
    return zero_fill_bands(counts, group_by)


def zero_fill_bands(counts: DataFrame, group_by: list[str] | None = None) -> DataFrame:
    """Expand per-band counts (``group_by``, ``_band``, ``measure``) to all fourteen bands.

    Missing bands get 0. Without ``group_by`` the result has exactly fourteen
    rows; with it, fourteen per group present in ``counts``.
    """
    group_by = group_by or []
    bins = score_bins(counts.sparkSession).select(BAND, "bin_name")
    if group_by:
        # One pass over the counts: each group gathers its (at most fourteen)
        # band counts, then every band number is looked up in that map.
        per_group = counts.groupBy(*group_by).agg(
            F.map_from_entries(F.collect_list(F.struct(BAND, "measure"))).alias("_m")
        )
        filled = per_group.select(
            *group_by, "_m", F.explode(F.sequence(F.lit(0), F.lit(BAND_COUNT - 1))).alias(BAND)
        ).withColumn("measure", F.try_element_at("_m", F.col(BAND))).join(F.broadcast(bins), BAND)
    else:
        filled = bins.join(F.broadcast(counts), BAND, "left")
    return filled.select(
        *group_by, "bin_name", F.coalesce(F.col("measure"), F.lit(0)).cast("bigint").alias("measure")
    )


def band_join(rows: DataFrame, value: Column | str, keep: list[str]) -> DataFrame:
    """Range join of the bands to ``rows`` on ``min <= value <= max``, keeping empty bands.

    Each row meets the band its value falls in through an equi-join on the band
    number against the broadcast band table (fourteen rows); bands that no row
    reaches are added back once, with null row columns.
    """
    v = F.col(value) if isinstance(value, str) else value
    bins = score_bins(rows.sparkSession)
    banded = rows.select(*keep, band_index(v).alias(BAND)).where(F.col(BAND).isNotNull())
    matched = banded.join(F.broadcast(bins), BAND, "inner")
    present = banded.select(BAND).distinct()
    types = dict(rows.dtypes)
    empty = bins.join(present, BAND, "left_anti").select(
        "*", *[F.lit(None).cast(types[c]).alias(c) for c in keep]
    )
    cols = ["bin_name", "min", "max", *keep]
    return matched.select(*cols).unionByName(empty.select(*cols))
