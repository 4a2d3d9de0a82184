"""Hand-checked values on a fourteen-day series starting Monday 2024-01-01, with a
made-up forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockcast.operators import features as FE
from stockcast.operators import metrics as ME
from stockcast.operators import peaks as PK
from stockcast.operators import profile as PR
from stockcast.operators import statistical as ST
from stockcast.operators import stock as SK

Y = [0, 0, 10, 0, 0, 0, 60, 0, 5, 0, 0, 120, 0, 5]
P = [0, 1, 8, 0, 0.5, 2, 30, 0, 6, 0, 1, 70, 0, 0]
DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(14)]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, d, float(y), float(p)) for d, y, p in zip(DAYS, Y, P)]
    return spark.createDataFrame(data, "series_id long, date date, y_true double, y_pred double")


@pytest.fixture(scope="module")
def clean(rows):
    return rows.select("series_id", "date", F.col("y_true").alias("sales_qty"))


def test_metrics(rows):
    m = ME.with_score_and_health(ME.evaluate(rows, ["series_id"])).collect()[0]
    assert m.wape == pytest.approx(0.4625)
    assert m.weekly_wape == pytest.approx(0.4075)
    assert m.bias_pct == pytest.approx(-40.75)
    assert m.mae == pytest.approx(6.607143, abs=1e-6)
    assert m.rmse == pytest.approx(15.666730, abs=1e-6)
    assert m.pred_true_ratio == pytest.approx(0.5925)
    assert m.precision == pytest.approx(0.571429, abs=1e-6)
    assert m.recall == pytest.approx(0.8)
    assert m.f1 == pytest.approx(0.666667, abs=1e-6)
    assert m.under50_rate == 1 and m.under100_rate == 1
    assert m.peak_mae_50 == pytest.approx(40) and m.peak_mae_100 == pytest.approx(50)
    assert m.focused_score == pytest.approx(0.434875)
    assert m.health == "OK"


def test_profile_and_peaks(clean):
    prof = PR.series_profile(clean).collect()[0]
    assert prof.adi == 2.75 and prof.cv2 == pytest.approx(1.586, abs=1e-9) and prof.demand_class == "lumpy"
    split = PK.peak_split(clean)
    s = PK.peak_summary(split).collect()[0]
    assert s.peak_threshold == pytest.approx(108)
    assert s.peak_days == 1 and s.routine_total == pytest.approx(80)


def test_buffers(rows):
    b = SK.residual_buffers(rows, ["series_id"]).collect()[0]
    assert (b.p50, b.p75, b.p90) == pytest.approx((17.5, 35, 44))
    assert b.std1 == pytest.approx(14.545013, abs=1e-6)


def test_smoothers(spark, clean):
    cut = spark.createDataFrame(
        [(1, 2024, "test", DAYS[-1])], "series_id long, test_year int, purpose string, hist_end date"
    )
    st = ST.history_state(clean, cut).collect()[0]
    assert st["last"] == 5
    assert st["ma7"] == pytest.approx(18.571429, abs=1e-6)
    assert st["ses"][3] == pytest.approx(20.933802, abs=1e-6)
    assert st["tsb"][5] == pytest.approx(9.077793, abs=1e-6)
    assert st["cro"][5] == pytest.approx(13.615243, abs=1e-6)


def test_slope_and_rates(spark, clean):
    w = FE._w()
    t = FE.with_index(clean)
    slope = t.select("date", F.regr_slope("sales_qty", "t").over(w.rowsBetween(-13, 0)).alias("s"))
    assert slope.where(F.col("date") == DAYS[-1]).collect()[0].s == pytest.approx(2.219780, abs=1e-6)
    rates = FE.rolling_event_rates(clean).where(F.col("date") == DAYS[3]).collect()[0]
    assert rates.rate_pos_30 == pytest.approx(0.25)
