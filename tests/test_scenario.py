"""Scenario runs keep their results, and stock policies equal plain arithmetic."""

import datetime as dt

import pandas as pd
import pytest

from stockcast.config import DEFAULT, POLICIES, Settings
from stockcast.operators import stock as SK
from stockcast.plans import scenario as SC


def test_two_settings_on_one_output_folder_keep_their_results(spark, sf0001):
    first = SC.scenario_tables(spark, sf0001)
    before = sorted(map(str, first["summary"].collect()))
    other = SC.scenario_tables(spark, sf0001, settings=Settings(cutoff=dt.date(2024, 6, 30)))
    SC._RUNS.clear()  # as in another session
    again = SC.scenario_tables(spark, sf0001)
    assert before and sorted(map(str, first["summary"].collect())) == before == sorted(map(str, again["summary"].collect()))
    assert other["clean"].agg({"date": "max"}).first()[0] <= dt.date(2024, 6, 30)


@pytest.fixture(scope="module")
def planned(spark):
    start = dt.date(2024, 1, 1)  # a Monday
    demand = [0, 5, 0, 20, 3, 0, 0, 7, 0, 0, 60, 1, 0, 4, 2, 0]
    rows = pd.DataFrame({"series_id": 1, "date": [start + dt.timedelta(k) for k in range(16)], "y_true": map(float, demand), "y_pred": [4.0] * 8 + [9.0] * 8})
    buffers = pd.DataFrame({"series_id": [1], "p50": [1.0], "p75": [3.0], "p90": [8.0], "std1": [5.0], "std128": [6.4], "std165": [8.25]})
    kpis = SK.policy_kpis(spark.createDataFrame(rows), spark.createDataFrame(buffers), ["series_id"], DEFAULT).toPandas()
    return rows, buffers.iloc[0], kpis


def test_policies_equal_plain_arithmetic(planned):
    rows, buffers, kpis = planned
    weeks = rows.groupby(rows.index // 7)[["y_true", "y_pred"]].sum().iloc[:2]  # the third week is not whole
    scores = {}
    for granularity, periods in (("daily", rows), ("weekly", weeks)):
        for policy, buffer in POLICIES:
            plan = periods.y_pred + (buffers[buffer] if buffer else 0)
            got = kpis[(kpis.policy == policy) & (kpis.granularity == granularity)].iloc[0]
            short, demand = (periods.y_true - plan).clip(lower=0), periods.y_true.sum()
            service, ratio = 100 * (1 - (short > 0).mean()), plan.sum() / demand
            assert got.stockout_count == (short > 0).sum() and got.service_level_pct == pytest.approx(service, abs=0.006)
            assert got.total_shortage == pytest.approx(short.sum(), abs=0.06)
            assert got.total_excess == pytest.approx((plan - periods.y_true).clip(lower=0).sum(), abs=0.06)
            assert got.stock_to_demand_ratio == pytest.approx(ratio, abs=0.0006)
            assert (got.avg_stock, got.max_stock) == pytest.approx((plan.mean(), plan.max()), abs=0.006)
            balance = service / 100 - 0.5 * short.sum() / demand - 0.5 * max(0, ratio - 1.15)
            assert got.balance_score == pytest.approx(balance, abs=0.002)
            scores[granularity, policy] = balance
    assert len(kpis) == len(scores)


def test_the_best_weekly_policy_is_chosen(spark, planned):
    kpis = planned[2]
    best = SK.best_policy(spark.createDataFrame(kpis), ["series_id"]).first()
    weekly = kpis[kpis.granularity == "weekly"].sort_values("policy_pos")
    assert best["policy"] == weekly.loc[weekly.balance_score.idxmax()].policy
