"""Laws the results must obey whatever the data."""

import os

from pyspark.sql import functions as F

from stockcast.operators import clean as C
from stockcast.operators import features as FE
from stockcast.plans import inputs, jobs


def _dir(data_root, name):
    return os.path.join(data_root, name)


def test_audit_balances(spark, data_root):
    a = jobs.cleaning_audit(spark, _dir(data_root, "sf0.01"))
    bad = a.where(
        F.col("rows_in") - F.col("duplicates_dropped") + F.col("days_added") - F.col("days_cut") != F.col("rows_out")
    )
    assert bad.count() == 0


def test_peak_split_adds_up(spark, data_root):
    s = jobs.peak_split(spark, _dir(data_root, "sf0.01"))
    assert s.where(F.abs(F.col("routine_qty") + F.col("project_peak_qty") - F.col("sales_qty")) > 1e-9).count() == 0


def test_clean_is_gap_free_and_non_negative(spark, data_root):
    c = inputs.clean_daily_series(spark, _dir(data_root, "odd"))
    span = c.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("date").alias("d"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("span"),
    )
    assert span.where((F.col("n") != F.col("d")) | (F.col("n") != F.col("span"))).count() == 0
    assert c.where(F.col("sales_qty") < 0).count() == 0


def test_features_do_not_look_ahead(spark, data_root):
    """Changing demand on or after a day never changes that day's features."""
    c = inputs.clean_daily_series(spark, _dir(data_root, "sf0.001"))
    sid, day = c.select("series_id", "date").orderBy("series_id", "date").take(400)[-1]
    changed = c.withColumn(
        "sales_qty",
        F.when((F.col("series_id") == sid) & (F.col("date") >= day), F.col("sales_qty") + 37.0).otherwise(F.col("sales_qty")),
    )
    cols = [n for n in FE.feature_columns(FE.feature_table(c)) if n not in ("sales_qty",)]
    a = FE.feature_table(c).where((F.col("series_id") == sid) & (F.col("date") == day)).select(*cols).collect()[0]
    b = FE.feature_table(changed).where((F.col("series_id") == sid) & (F.col("date") == day)).select(*cols).collect()[0]
    assert a == b


def test_stock_plan_balances(spark, data_root):
    d = jobs.stock_plan_daily(spark, _dir(data_root, "sf0.01"))
    gap = F.col("stock_plan") - F.col("y_true") - (F.col("excess") - F.col("shortage"))
    assert d.where(F.abs(gap) > 1e-6).count() == 0


def test_weekly_plan_differs_from_weekly_kpis(spark, data_root):
    """Weekly plans add the daily buffer on every day; weekly KPIs add it once per
    week. Where the chosen buffer is positive the two plan totals differ."""
    data_dir = _dir(data_root, "sf0.01")
    weekly = jobs.stock_plan_weekly(spark, data_dir).groupBy("series_id").agg(F.sum("stock_plan").alias("a"))
    chosen = jobs.best_policy(spark, data_dir).select("series_id", "policy")
    kpi = (
        jobs.policy_kpis(spark, data_dir).where(F.col("granularity") == "weekly").join(chosen, ["series_id", "policy"])
        .select("series_id", "policy", F.col("total_stock_plan").alias("b"))
    )
    both = weekly.join(kpi, "series_id").collect()
    assert both
    buffered = [r for r in both if r.policy != "forecast" and r.a > 0]
    assert all(abs(r.a - r.b) > 0.1 for r in buffered)


def test_lines_ignore_replays_and_order(spark, data_root):
    lines = spark.read.parquet(os.path.join(_dir(data_root, "sf0.001"), "invoice_lines.parquet"))
    cal = spark.read.parquet(os.path.join(_dir(data_root, "sf0.001"), "holiday_calendar.parquet"))
    once = C.clean_lines(lines, cal)
    twice = C.clean_lines(lines.unionByName(lines).orderBy(F.rand(7)), cal)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
