"""Ranking, selection and calibration on made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from stockcast.config import METRIC_COLUMNS
from stockcast.operators import ranking as RK


def test_winner_is_the_best_covered_and_healthy_model(spark):
    folds = [("A", y, 0.5, "OK") for y in (2023, 2024, 2025)]
    folds += [("B", y, 0.3, "OK" if y < 2025 else "WARN") for y in (2023, 2024, 2025)]
    folds += [("C", y, 0.1, "OK") for y in (2024, 2025)]
    rows = [(1, m, "g", "full", h, y, *[s] * len(METRIC_COLUMNS), s) for m, y, s, h in folds]
    columns = ["series_id", "model", "model_group", "history_mode", "health", "test_year", *METRIC_COLUMNS, "focused_score"]
    ranking = RK.model_ranking(spark.createDataFrame(rows, columns))
    assert [(r["model"], r["health_summary"]) for r in ranking.orderBy("rank").collect()] == [
        ("B", "WARN (2/3 healthy years)"), ("A", "OK (3/3)"), ("C", "OK (2/2)")]
    (best,) = RK.best_model(ranking).collect()
    assert (best["model"], best["rank"], best["selection_tier"], best["best_model_is_flagged"]) == ("A", 2, 1, False)


def rows(spark, values):
    start = dt.date(2024, 1, 1)
    found = [(1, split, start + dt.timedelta(k + 400 * (split == "test")), float(y), float(p)) for split in ("val", "test") for k, (y, p) in enumerate(values)]
    return spark.createDataFrame(found, "series_id long, split string, date date, y_true double, y_pred double")
