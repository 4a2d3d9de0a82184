"""Readers for the raw inputs: daily extract, invoice lines, outside forecasts,
holiday calendar and series catalog. Parquet by default; CSV with a header is
accepted for the daily extract, cast to the documented types on entry."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COVARIATES, INT_COVARIATES

REQUIRED_DEMAND_COLUMNS = ("date", "sales_qty")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def validate_and_cast(df: DataFrame) -> DataFrame:
    """Fail without ``date`` or ``sales_qty``; parse dates and cast quantities and
    covariates to their types. Absent covariates are added as nulls."""
    missing = [c for c in REQUIRED_DEMAND_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"daily demand input lacks required column(s): {', '.join(missing)}")
    out = df.withColumns(
        {
            "date": F.to_date(F.col("date")),
            "sales_qty": F.col("sales_qty").cast("double"),
        }
    )
    casts = {}
    for c in COVARIATES:
        typ = "int" if c in INT_COVARIATES else "double"
        casts[c] = F.col(c).cast(typ) if c in df.columns else F.lit(None).cast(typ)
    out = out.withColumns(casts)
    if "series_id" not in out.columns:
        out = out.withColumn("series_id", F.lit(0).cast("bigint"))
    if "seq" not in out.columns:
        out = out.withColumn("seq", F.monotonically_increasing_id())
    return out


def read_demand_csv(spark: SparkSession, path: str) -> DataFrame:
    """A daily demand file with a header row, as exported by an order system."""
    return validate_and_cast(spark.read.csv(path, header=True))


def read_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily extract: ``daily_demand.parquet``, or where there is none, ``daily_demand.csv``."""
    try:
        return read_table(spark, data_dir, "daily_demand")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_demand_csv(spark, os.path.join(data_dir, "daily_demand.csv"))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_submissions")


def read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")
