"""Separation of one-off project peaks from routine demand.

A series' peak threshold is the linearly interpolated quantile of its positive
days. The exact version uses ``percentile`` per series (bounded by the days of a
series). For very long or very many series, :func:`approx_peak_threshold` uses
``percentile_approx``, a mergeable quantile sketch with a stated rank error, so a
hot series is summarised map-side rather than gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.columns import round_half_up



def peak_split(clean: DataFrame, settings: Settings = DEFAULT, threshold: float | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Each day with routine and peak quantities. The threshold is a window
    aggregate over the whole series, so the split needs no join; planners who know the
    size of their projects give ``threshold`` instead. The columns of ``clean`` named in
    ``keep`` follow."""
    Y = F.col("sales_qty")
    series = Window.partitionBy("series_id")
    thr = F.percentile(F.when(Y > 0, Y), F.lit(settings.peak_quantile)).over(series) if threshold is None else F.lit(float(threshold))
    staged = clean.select("series_id", "date", "sales_qty", thr.alias("peak_threshold"), *keep)
    is_peak = (Y > 0) & F.col("peak_threshold").isNotNull() & (Y > F.col("peak_threshold"))
    return staged.select(
        "series_id",
        "date",
        "sales_qty",
        F.when(is_peak, F.lit(0.0)).otherwise(Y).alias("routine_qty"),
        F.when(is_peak, Y).otherwise(F.lit(0.0)).alias("project_peak_qty"),
        F.when(is_peak, 1).otherwise(0).cast("int").alias("is_project_peak"),
        F.col("peak_threshold").cast("double"),
        *keep,
    )


def peak_days(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_project_peak") == 1).select("series_id", "date", "sales_qty", "peak_threshold")


def peak_summary(split: DataFrame) -> DataFrame:
    Y = F.col("sales_qty")
    agg = split.groupBy("series_id").agg(
        F.first("peak_threshold").alias("peak_threshold"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("sales_qty").alias("original_total"),
        F.sum("routine_qty").alias("routine_total"),
        F.sum("project_peak_qty").alias("peak_total"),
        F.sum("is_project_peak").alias("peak_days"),
        F.count_if(Y > 0).alias("positive_days_original"),
        F.count_if(F.col("routine_qty") > 0).alias("positive_days_routine"),
        F.count_if(Y == 0).alias("zero_original"),
        F.count_if(F.col("routine_qty") == 0).alias("zero_routine"),
    )
    return agg.select(
        "series_id",
        F.lit("positive_sales_gt_P95").alias("peak_rule"),
        "peak_threshold",
        F.col("n_rows").cast("bigint"),
        "original_total",
        "routine_total",
        "peak_total",
        F.col("peak_days").cast("bigint"),
        round_half_up(
            F.when(F.col("original_total") != 0, 100.0 * F.col("peak_total") / F.col("original_total")), 2
        ).alias("peak_share_pct"),
        F.col("positive_days_original").cast("bigint"),
        F.col("positive_days_routine").cast("bigint"),
        round_half_up(100.0 * F.col("zero_original") / F.col("n_rows"), 2).alias("zero_pct_original"),
        round_half_up(100.0 * F.col("zero_routine") / F.col("n_rows"), 2).alias("zero_pct_routine"),
    )


def routine_series(split: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The clean series with sales replaced by routine demand (peaks removed). ``split`` kept
    the other ``columns`` of the clean series, so no days are joined."""
    return split.withColumn("sales_qty", F.col("routine_qty")).select(*columns)


def approx_peak_threshold(clean: DataFrame, settings: Settings = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Sketch-based threshold with rank error at most n / ``accuracy``; exact count."""
    Y = F.col("sales_qty")
    pos = clean.where(Y > 0)
    return pos.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_positive"),
        F.percentile_approx("sales_qty", settings.peak_quantile, accuracy).cast("double").alias("threshold"),
    )
