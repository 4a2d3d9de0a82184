"""Inputs that planners bring: a CSV extract, and a peak threshold of their own."""

import pytest

from stockcast.operators.peaks import peak_split
from stockcast.plans import jobs
from stockcast.sources.tables import read_demand_csv


def test_jobs_run_on_a_csv_extract(spark, tmp_path):
    rows = ["2024-01-01,5,1", "2024-01-03,-2,1", "2024-01-04,9,1", "2024-01-04,7,1", "2024-01-01,4,2"]  # made up
    (tmp_path / "daily_demand.csv").write_text("date,sales_qty,series_id\n" + "\n".join(rows) + "\n")
    clean = jobs.clean_daily_series(spark, str(tmp_path)).where("series_id = 1 AND date <= '2024-01-04'").orderBy("date")
    assert [r["sales_qty"] for r in clean.collect()] == [5.0, 0.0, 0.0, 7.0]


def test_a_missing_column_is_named(spark, tmp_path):
    (tmp_path / "x.csv").write_text("date,amount\n2024-01-01,5\n")
    with pytest.raises(ValueError, match="sales_qty"):
        read_demand_csv(spark, str(tmp_path / "x.csv"))


def test_peaks_are_split_at_a_given_threshold(spark):
    clean = spark.createDataFrame([(1, k, float(q)) for k, q in enumerate([0, 10, 11, 40])], "series_id long, date long, sales_qty double")
    found = peak_split(clean, threshold=10).orderBy("date").collect()
    assert [(r["routine_qty"], r["project_peak_qty"]) for r in found] == [(0, 0), (10, 0), (0, 11), (0, 40)]
