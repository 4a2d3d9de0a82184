"""Whether an outside forecast beats simple ones that knew no more when it was issued."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from .metrics import evaluate, with_score_and_health

#: The forecasts compared; equal scores go to the first.
FORECASTS = ("Seasonal_Naive", "MA_30", "source")


def with_benchmarks(submissions: DataFrame, clean: DataFrame) -> DataFrame:
    """``submissions`` on days of the series, with ``y_true`` and the two benchmarks.

    A benchmark knows the days before both the target day and the day of issue. Clean series
    have no gaps, so all it needs lies on the last of these days: one lookup finds the mean of
    the 30 days up to it and the demand of the last seven, one for each weekday. Days that lack
    a benchmark are left out."""
    ordered = Window.partitionBy("series_id").orderBy("date")
    known = clean.select(
        "series_id", F.col("date").alias("last_known"),
        F.avg("sales_qty").over(ordered.rowsBetween(-29, 0)).alias("MA_30"),
        F.reverse(F.collect_list("sales_qty").over(ordered.rowsBetween(-6, 0))).alias("week"),
    )
    ends = clean.groupBy("series_id").agg(F.max("date").alias("end"))
    actual = clean.select("series_id", F.col("date").alias("target_date"), F.col("sales_qty").alias("y_true"))
    before = F.date_sub(F.least("target_date", F.to_date("issued_at")), 1)
    rows = submissions.join(actual, ["series_id", "target_date"]).join(ends, "series_id").withColumn("last_known", F.least(before, "end"))
    back = F.pmod(F.weekday("last_known") - F.weekday("target_date"), F.lit(7))
    naive = F.get("week", back).alias("Seasonal_Naive")
    found = rows.join(known, ["series_id", "last_known"]).select("series_id", "source", F.col("target_date").alias("date"), "y_true", "y_pred", "MA_30", naive)
    return found.where(F.col("Seasonal_Naive").isNotNull())


def value_added(submissions: DataFrame, clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Weekly error and focused score of each source and both benchmarks, per series and year over
    the same days, and which of them is ``best``. ``submissions``: ``series_id``, ``source``,
    ``target_date``, ``issued_at`` and ``y_pred``, one row per key and day."""
    usable = submissions.where(F.col("y_pred").isNotNull() & ~F.isnan("y_pred"))
    values = {"Seasonal_Naive": "Seasonal_Naive", "MA_30": "MA_30", "source": "y_pred"}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("forecast"), F.col(values[name]).alias("value")) for name in FORECASTS])).alias("f")
    rows = with_benchmarks(usable, clean).select("series_id", "source", F.year("date").cast("int").alias("year"), "date", "y_true", each)
    keys = ["series_id", "source", "year"]
    scored = with_score_and_health(evaluate(rows.select(*keys, "date", "y_true", "f.forecast", F.col("f.value").alias("y_pred")), [*keys, "forecast"], settings), settings)
    of = lambda name, column: F.max(F.when(F.col("forecast") == name, F.col(column)))
    order = F.array_position(F.array(*map(F.lit, FORECASTS)), F.col("forecast"))
    return scored.groupBy(*keys).agg(
        F.max("n_obs").alias("n_obs"),
        of("source", "weekly_wape").alias("source_weekly_wape"), of("Seasonal_Naive", "weekly_wape").alias("naive_weekly_wape"), of("MA_30", "weekly_wape").alias("ma30_weekly_wape"),
        of("source", "focused_score").alias("source_score"), of("Seasonal_Naive", "focused_score").alias("naive_score"), of("MA_30", "focused_score").alias("ma30_score"),
        F.min_by("forecast", F.struct(F.round("focused_score", 6), order)).alias("best"),
    )
