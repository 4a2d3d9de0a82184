"""Work on days of series is spread by rows, however well they compress."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockcast import session
from stockcast.operators import clean as C
from stockcast.operators import completeness as CO
from stockcast.operators import folds as FO
from stockcast.operators import peaks as PK
from stockcast.operators import statistical as ST
from stockcast.operators import stock as SK
from stockcast.plans import backtest as BT


@pytest.fixture(scope="module")
def days(spark, tmp_path_factory):
    """Two years of 20 series that sell every tenth day."""
    day = F.date_add(F.lit(dt.date(2021, 6, 1)), F.col("n").cast("int"))
    rows = spark.range(20 * 730).select((F.col("id") % 20).alias("series_id"), F.floor(F.col("id") / 20).alias("n"))
    rows = rows.select("series_id", day.alias("date"), F.when(F.col("n") % 10 == 0, 5.0).otherwise(0.0).alias("sales_qty"), F.col("n").alias("seq"))
    path = str(tmp_path_factory.mktemp("days") / "days")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def tasks(rows):
    return rows.select(F.spark_partition_id().alias("p")).distinct().count()


def test_cuts_take_one_pass_over_folds(days):
    folds = session.stage(FO.fold_calendar(days), "folds")
    cuts = ST.history_cuts(folds)
    assert cuts.count() == 3 * folds.count() > 0
    assert cuts.rdd.getNumPartitions() == folds.rdd.getNumPartitions()


def test_tasks_grow_with_rows(days, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 500)
    clean = session.stage(C.clean_daily(days), "clean-series")
    folds = FO.fold_calendar(clean)
    assert tasks(C.clean_daily(days)) > 10
    assert tasks(ST.history_state(clean, ST.history_cuts(folds))) > 10
    assert tasks(BT.statistical_backtest(clean).metrics) > 10


def test_days_with_their_demand_at_all_ages_are_spread_by_rows(days, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 500)
    loaded = days.withColumn("loaded_on", F.date_add("date", 1))
    assert tasks(CO._rows_in_force(loaded, ["series_id", "date"], "seq")) > 10
    assert tasks(CO._rows_in_force(loaded.withColumn("line_id", F.col("seq")), ["line_id"], "seq")) > 10


def test_daily_stock_plans_are_spread_by_rows(spark, days, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 500)
    series = spark.range(20).withColumnRenamed("id", "series_id")
    buffers = series.select("*", *[F.lit(2.0).alias(b) for b in SK.BUFFERS])
    chosen = series.withColumn("policy", F.lit("forecast"))
    plan = SK.stock_plan_daily(days.select("series_id", "date", F.col("sales_qty").alias("y_true"), F.lit(1.0).alias("y_pred")), buffers, chosen, ["series_id"])
    assert tasks(plan) > 10 and plan.count() == days.count()


def test_routine_series_join_no_days(days, capsys):
    clean = days.withColumn("sales_qty", F.when(F.col("seq") == 100, 90.0).otherwise(F.col("sales_qty")))
    routine = PK.routine_series(PK.peak_split(clean, keep=["seq"]), clean.columns)
    routine.explain()
    assert "Join" not in capsys.readouterr().out
    expected = clean.withColumn("sales_qty", F.when(F.col("seq") == 100, 0.0).otherwise(F.col("sales_qty")))
    assert routine.columns == clean.columns and routine.exceptAll(expected).isEmpty() and routine.count() == clean.count()
