"""Walk-forward backtest of the statistical forecasters and its result tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, METRIC_COLUMNS, MODEL_GROUPS, Settings
from ..operators import folds as FO
from ..operators import metrics as ME
from ..operators import statistical as ST

METRICS_COLUMNS = (
    "series_id",
    "model",
    "model_group",
    "history_mode",
    "horizon_kind",
    "health",
    "test_year",
    "n_obs",
    *METRIC_COLUMNS,
    "focused_score",
)


@dataclass
class Backtest:
    folds: DataFrame
    predictions: DataFrame
    metrics: DataFrame
    settings: DataFrame
    status: DataFrame
    tuned: DataFrame


def model_group(model: str | F.Column = "model") -> F.Column:
    mapping = F.create_map(*[x for k, v in MODEL_GROUPS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[F.col(model) if isinstance(model, str) else model], F.lit("other"))


def score_test_predictions(
    predictions: DataFrame, settings: Settings = DEFAULT, history_mode: str | None = "full", horizon_kind: str = "multi_step"
) -> DataFrame:
    """Metrics, focused score and health of every (series, model, fold) on its
    test rows. Predictions that come straight from the forecasters lie together by
    series, so they are scored without a shuffle; read from files, they take one."""
    test = predictions.where(F.col("split") == "test")
    keys = ["series_id", "model", "test_year"] + ([] if history_mode else ["history_mode"])
    m = ME.with_score_and_health(ME.evaluate(test, keys, settings), settings)
    if history_mode:
        m = m.withColumn("history_mode", F.lit(history_mode))
    m = m.withColumns({"model_group": model_group(), "horizon_kind": F.lit(horizon_kind)})
    return m.select(*METRICS_COLUMNS)


def statistical_backtest(clean: DataFrame, settings: Settings = DEFAULT) -> Backtest:
    folds = FO.fold_calendar(clean, settings)
    fc = ST.forecasts(clean, folds, settings)
    predictions = fc["predictions"]
    return Backtest(
        folds=folds,
        predictions=predictions,
        metrics=score_test_predictions(predictions, settings),
        settings=fc["settings"],
        status=FO.fold_status(clean, folds),
        tuned=fc["tuned"],
    )
