"""Scoring and calibration of forecasts made outside the backtest.

The forecast in force for each series, source and day is joined to the clean
series of both feeds; the validation year learns a cut and a damped scale, which
are applied to the validation and test years, and stock policies are scored on
the calibrated test year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..operators import calibrate as CA
from ..operators import metrics as ME
from ..operators import stock as SK
from . import inputs as I

KEYS = ["series_id", "source"]
VAL_YEAR = 2024
TEST_YEAR = 2025


def scored_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Outside forecasts in force with a number, joined to actual demand."""
    subs = I.latest_submissions(spark, data_dir).where(F.col("y_pred").isNotNull())
    clean = I.clean_all_series(spark, data_dir, settings).select("series_id", "date", F.col("sales_qty").alias("y_true"))
    return subs.select("series_id", "source", F.col("target_date").alias("date"), "y_pred").join(
        clean, ["series_id", "date"]
    )


def forecast_metrics(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return ME.evaluate(rows.withColumn("year", F.year("date").cast("int")), [*KEYS, "year"], settings)


def focused_score_health(metrics: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return ME.with_score_and_health(metrics, settings).select(*KEYS, "year", "focused_score", "health")


def with_split(rows: DataFrame) -> DataFrame:
    y = F.year("date")
    return rows.where(y.isin(VAL_YEAR, TEST_YEAR)).withColumn(
        "split", F.when(y == VAL_YEAR, F.lit("val")).otherwise(F.lit("test"))
    )


def choose_cut(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    val = rows.where(F.year("date") == VAL_YEAR)
    return CA.choose_cut(val, KEYS, settings)


def calibration_factor(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    val = rows.where(F.year("date") == VAL_YEAR)
    cut = CA.choose_cut(val, KEYS, settings)
    cut_rows = val.join(cut, KEYS).withColumn("y_pred", CA.apply_cut(F.col("y_pred"), F.col("threshold")))
    return CA.calibration_factor(cut_rows, KEYS, settings)


def calibrate_submissions(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    cal = CA.calibrate(with_split(rows).select(*KEYS, "split", "date", "y_true", "y_pred"), KEYS, settings)
    return cal.select(
        *KEYS, "split", "date", "y_true", "y_pred_raw", "y_pred", "cut_threshold", "calibration_factor", "calibration_applied"
    )


def submission_policy_kpis(calibrated: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    buffers = SK.residual_buffers(calibrated.where(F.col("split") == "val"), KEYS)
    test = calibrated.where(F.col("split") == "test")
    kpis = SK.policy_kpis(test, buffers, KEYS, settings)
    return kpis.select(
        "source", "series_id", *SK.POLICY_KPI_COLUMNS
    )
