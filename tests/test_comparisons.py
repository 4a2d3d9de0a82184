"""Peak rules and outside forecasts against plain pandas. All demand is made up."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from stockcast.operators.peak_rules import check_approx_thresholds, compare_peak_rules
from stockcast.operators.value_added import value_added, with_benchmarks

START = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def demand():
    draw = np.random.default_rng(4)
    quantity = {1: draw.poisson(2, 500) * draw.integers(1, 70, 500), 2: np.zeros(40), 3: np.ones(90)}
    return pd.concat([pd.DataFrame({"series_id": s, "date": [START + dt.timedelta(k) for k in range(len(q))], "sales_qty": q.astype(float), "feed": "daily"}) for s, q in quantity.items()])


def test_peak_rules(spark, demand):
    got = compare_peak_rules(spark.createDataFrame(demand), sizes=(50, 100)).toPandas().set_index(["series_id", "peak_rule"])
    assert len(got) == 9
    y = demand[demand.series_id == 1].sales_qty
    for rule, threshold in (("positive_sales_gt_P95", np.quantile(y[y > 0], 0.95)), ("manual_override_gt_50", 50), ("manual_override_gt_100", 100)):
        row = got.loc[1, rule]
        assert row.peak_threshold == pytest.approx(threshold) and row.peak_days == (y > threshold).sum()
        assert row.peak_total == y[y > threshold].sum() and row.peak_total + row.routine_total == y.sum()
        assert row.routine_zero_pct == pytest.approx(100 * ((y == 0) | (y > threshold)).mean(), abs=0.006)
    assert got.loc[2].peak_threshold.isna().all() and (got.loc[2].peak_days == 0).all() and set(got.loc[3].routine_class) == {"smooth"}


def test_sketched_thresholds_stay_within_their_bound(spark, demand):
    got = check_approx_thresholds(spark.createDataFrame(demand)).toPandas().set_index("series_id")
    assert set(got.index) == {1, 3} and got.within_bound.all()
    y = np.sort(demand[(demand.series_id == 1) & (demand.sales_qty > 0)].sales_qty)
    row = got.loc[1]
    assert y[row.rank_low - 1] == y[row.rank_high - 1] == row.approx_threshold and row.exact_threshold == pytest.approx(np.quantile(y, 0.95))
    assert row.exact_peak_days == (y > row.exact_threshold).sum() and (got.loc[3].rank_low, got.loc[3].rank_high) == (1, 90)


def test_benchmarks_know_no_more_than_the_source(spark, demand):
    clean = demand[demand.series_id == 1].reset_index(drop=True)
    draw, rows = np.random.default_rng(5), []
    for k in range(0, 500, 3):
        day = START + dt.timedelta(k)
        rows.append((1, "planner", day, dt.datetime.combine(day - dt.timedelta(int(draw.integers(-2, 40))), dt.time(9)), float(clean.sales_qty[k])))
    submissions = spark.createDataFrame(rows, "series_id long, source string, target_date date, issued_at timestamp_ntz, y_pred double")
    found = {r["date"]: r for r in with_benchmarks(submissions, spark.createDataFrame(clean)).collect()}
    for _, _, day, issued, _ in rows:
        known = clean[(clean.date < day) & (clean.date < issued.date())]
        same = known[[d.weekday() == day.weekday() for d in known.date]]
        assert (day in found) == (len(same) > 0)
        if len(same):
            assert (found[day]["Seasonal_Naive"], found[day]["MA_30"]) == pytest.approx((same.sales_qty.iloc[-1], known.sales_qty.tail(30).mean()))
    years = value_added(submissions, spark.createDataFrame(clean)).toPandas()
    assert set(years.best) == {"source"} and (years.source_weekly_wape == 0).all() and years.n_obs.sum() == len(found)
