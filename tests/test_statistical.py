"""The closed-form statistical forecasters equal their literal recurrences."""

import math
import os

import pytest

from stockcast.plans import inputs, jobs

from . import brute_force as B


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecasts_equal_recurrences(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    clean = inputs.clean_daily_series(spark, data_dir).toPandas().sort_values(["series_id", "date"])
    fc = jobs._statistical(spark, data_dir)
    got = {
        (r.series_id, r.model, r.test_year, r.split, r.date): r.y_pred for r in fc["predictions"].toPandas().itertuples()
    }
    expected = {}
    tuned = {}
    for sid, g in clean.groupby("series_id"):
        preds, tune = B.backtest_series(list(g.date), list(g.sales_qty))
        expected.update({(sid, *k): v for k, v in preds.items()})
        tuned.update({(sid, y): v for y, v in tune.items()})
    assert set(got) == set(expected)
    bad = [k for k, v in expected.items() if not math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)]
    assert not bad, bad[:5]
    ses = {(r.series_id, r.test_year): (r.alpha, r.val_wape) for r in jobs.tune_ses(spark, data_dir).toPandas().itertuples()}
    for key, (alpha, wape, *_rest) in tuned.items():
        assert ses[key][0] == alpha
        assert (wape is None and ses[key][1] != ses[key][1]) or math.isclose(ses[key][1], wape, rel_tol=1e-9)
