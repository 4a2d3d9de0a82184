"""Inputs of the sequence model: scaled look-back windows per series and fold.

Demand is log-scaled and standardized per series and fold with the mean and
population standard deviation of ``ln(1 + y)`` over the fold's train and
validation days together. Each train day with ``lookback`` earlier train days
gets the window of the preceding scaled values (oldest first) and its own scaled
value as the target. The clean series is gap-free, so a row frame is a day frame;
the frame is bounded, so each row costs ``lookback`` steps whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOOKBACK = 30
EPS = 1e-6


def scaled_series(clean: DataFrame, folds: DataFrame) -> DataFrame:
    """``series_id, test_year, date, role ('train'|'val'), y, s, scale_mean, scale_sd``
    over each fold's train and validation days."""
    spans = folds.select("series_id", "test_year", "train_start", "train_end", "val_end")
    rows = clean.select("series_id", "date", F.col("sales_qty").alias("y")).join(spans, "series_id").where(
        (F.col("date") >= F.col("train_start")) & (F.col("date") <= F.col("val_end"))
    )
    w = Window.partitionBy("series_id", "test_year")
    lg = F.log1p(F.col("y"))
    staged = rows.withColumns({"scale_mean": F.avg(lg).over(w), "scale_sd": F.stddev_pop(lg).over(w)})
    return staged.select(
        "series_id",
        "test_year",
        "date",
        F.when(F.col("date") <= F.col("train_end"), F.lit("train")).otherwise(F.lit("val")).alias("role"),
        "y",
        ((lg - F.col("scale_mean")) / (F.col("scale_sd") + EPS)).alias("s"),
        "scale_mean",
        "scale_sd",
    )


def sequence_windows(clean: DataFrame, folds: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    scaled = scaled_series(clean, folds).where(F.col("role") == "train")
    w = Window.partitionBy("series_id", "test_year").orderBy("date").rowsBetween(-lookback, -1)
    framed = scaled.withColumn("window", F.collect_list("s").over(w))
    return framed.where(F.size("window") == lookback).select(
        "series_id",
        F.col("test_year").cast("int").alias("test_year"),
        "date",
        "window",
        F.col("s").alias("target"),
        "scale_mean",
        "scale_sd",
    )
