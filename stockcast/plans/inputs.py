"""Clean inputs shared by the jobs: the daily-fed series, the line-fed series,
both together, and the outside forecasts in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, Settings
from ..operators import clean as C
from ..sources import tables as T


def clean_daily_series(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return C.clean_daily(T.read_daily_demand(spark, data_dir), settings)


def clean_line_series(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return C.clean_lines(T.read_invoice_lines(spark, data_dir), T.read_calendar(spark, data_dir), settings)


def clean_all_series(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clean series of both feeds. A series draws its rows from one feed only."""
    return clean_daily_series(spark, data_dir, settings).unionByName(
        clean_line_series(spark, data_dir, settings)
    )


def latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_submissions(T.read_submissions(spark, data_dir))
