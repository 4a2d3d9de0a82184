"""The numbers behind the usual forecast charts, as tables: period totals,
cumulative curves, residual histograms, forecast bands and top-model curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bin_of
from ..config import DEFAULT, Settings
from .stock import weekly_resample


def actual_vs_forecast(test_rows: DataFrame) -> DataFrame:
    """Weekly (Sunday-labelled, empty weeks 0, partial last week dropped) and
    monthly totals of demand and forecast per series and model."""
    keys = ["series_id", "model"]
    weekly = weekly_resample(test_rows, keys, ["y_true", "y_pred"]).select(
        *keys, F.lit("week").alias("period_kind"), F.col("week_end").alias("period_end"), "y_true", "y_pred"
    )
    monthly = test_rows.groupBy(*keys, F.last_day("date").alias("period_end")).agg(
        F.sum("y_true").alias("y_true"), F.sum("y_pred").alias("y_pred")
    ).select(*keys, F.lit("month").alias("period_kind"), "period_end", "y_true", "y_pred")
    return weekly.unionByName(monthly)


def cumulative_curves(test_rows: DataFrame, keys: list[str] = ("series_id",)) -> DataFrame:
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return test_rows.select(
        *keys, "date", F.sum("y_true").over(w).alias("cum_true"), F.sum("y_pred").over(w).alias("cum_pred")
    )


def residual_histogram(test_rows: DataFrame, best: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Equal-width histogram of y - p per series and model: 40 bins for the
    winner, 30 for the others, with the mean residual."""
    keys = ["series_id", "model"]
    res = test_rows.select(*keys, (F.col("y_true") - F.col("y_pred")).alias("r"))
    win = best.select("series_id", F.col("model").alias("_best"))
    rng = res.groupBy(*keys).agg(F.min("r").alias("lo0"), F.max("r").alias("hi0"), F.avg("r").alias("mean_residual"))
    rng = rng.join(win, "series_id", "left").select(
        *keys,
        "mean_residual",
        F.when(F.col("model") == F.col("_best"), F.lit(settings.histogram_bins)).otherwise(F.lit(30)).alias("bins"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    binned = (
        res.join(rng.select(*keys, "lo", "width", "bins"), keys)
        .select(*keys, bin_of(F.col("r"), F.col("lo"), F.col("width"), F.col("bins")).alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n_days"))
    )
    spine = rng.select(*keys, "lo", "width", "mean_residual", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return spine.join(binned, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
        "mean_residual",
    )


def forecast_band(best_test: DataFrame, buffers: DataFrame) -> DataFrame:
    rows = best_test.join(buffers.select("series_id", "std128"), "series_id", "left")
    hi = F.col("y_pred") + F.coalesce(F.col("std128"), F.lit(0.0))
    return rows.select(
        "series_id",
        "date",
        "y_true",
        F.col("y_pred").alias("band_lo"),
        hi.alias("band_hi"),
        ((F.col("y_true") >= F.col("y_pred")) & (F.col("y_true") <= hi)).alias("inside"),
    )


def top_model_curves(test_rows: DataFrame, ranking: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Weekly curves of each series' 3 best models and cumulative curves of its 5
    best, ordering by focused score alone (ties by name)."""
    w = Window.partitionBy("series_id").orderBy(
        F.asc_nulls_last(F.round("focused_score", settings.score_decimals)), F.asc("model")
    )
    pos = ranking.select("series_id", "model", F.row_number().over(w).alias("model_position")).where(
        F.col("model_position") <= 5
    )
    rows = test_rows.join(pos, ["series_id", "model"])
    weekly = weekly_resample(rows.where(F.col("model_position") <= 3), ["series_id", "model", "model_position"], ["y_true", "y_pred"])
    weekly = weekly.select(
        "series_id", F.lit("weekly").alias("curve"), "model", "model_position", F.col("week_end").alias("period_end"), "y_true", "y_pred"
    )
    cum = cumulative_curves(rows, ["series_id", "model", "model_position"]).select(
        "series_id", F.lit("cumulative").alias("curve"), "model", "model_position", F.col("date").alias("period_end"),
        F.col("cum_true").alias("y_true"), F.col("cum_pred").alias("y_pred"),
    )
    return weekly.unionByName(cum).withColumn("model_position", F.col("model_position").cast("int"))


def residuals(best_test: DataFrame) -> DataFrame:
    """Demand minus forecast per series and test day of the winner."""
    return best_test.select(
        "series_id", "model", "test_year", "date", "y_true", "y_pred", (F.col("y_true") - F.col("y_pred")).alias("residual")
    )
