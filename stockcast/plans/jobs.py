"""One function per job, each taking ``(spark, data_dir)`` and returning its result.

``data_dir`` holds the raw tables as ``<name>.parquet``. Jobs that write tables
write them under :func:`stockcast.session.output_dir`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, STATISTICAL_MODELS
from ..operators import clean as C
from ..operators import completeness as CO
from ..operators import diagnostics as DG
from ..operators import features as FE
from ..operators import folds as FO
from ..operators import learned as LE
from ..operators import statistical as ST
from ..operators import peak_rules as PL
from ..operators import peaks as PK
from ..operators import pooled as PO
from ..operators import profile as PR
from ..operators import ranking as RK
from ..operators import stack as SA
from ..operators import stock as SK
from ..operators import value_added as VA
from ..session import output_dir, stage
from ..sources import sinks
from ..sources import tables as T
from ..streaming import lines_stream as LS
from . import backtest as BT
from . import decisions as DE
from . import inputs as I
from . import learned as LN
from . import scenario as SC
from . import submissions as SU


# --- cleaning ---------------------------------------------------------------------------------
def clean_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily series of the daily feed; writes the series and its audit."""
    raw = T.read_daily_demand(spark, data_dir)
    out = os.path.join(output_dir(spark), "runs", uuid.uuid4().hex)
    sinks.write_result(C.cleaning_audit(raw), out, "cleaning_audit")
    clean = C.clean_daily(raw)
    sinks.write_result(clean, out, "clean_daily_series")
    return sinks.read_result(spark, out, "clean_daily_series")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_audit(T.read_daily_demand(spark, data_dir))


def lines_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily series of the line feed; writes the series."""
    out = os.path.join(output_dir(spark), "runs", uuid.uuid4().hex)
    sinks.write_result(I.clean_line_series(spark, data_dir), out, "lines_daily_demand")
    return sinks.read_result(spark, out, "lines_daily_demand")


def latest_forecast_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.latest_submissions(spark, data_dir)


def demand_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete demand is up to 60 days after a sales day, to choose a safe data cutoff."""
    return CO.demand_completeness(T.read_daily_demand(spark, data_dir), T.read_invoice_lines(spark, data_dir))


# --- profiling and peaks ------------------------------------------------------------------------
def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.series_profile(I.clean_daily_series(spark, data_dir))


def yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.yearly_profile(I.clean_daily_series(spark, data_dir))


def demand_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.demand_class_mix(I.clean_all_series(spark, data_dir), T.read_catalog(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.monthly_demand(I.clean_daily_series(spark, data_dir))


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.demand_histogram(I.clean_daily_series(spark, data_dir))


def yearly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.yearly_box_stats(I.clean_daily_series(spark, data_dir))


def demand_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.demand_size_bands(I.clean_daily_series(spark, data_dir))


def peak_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return PK.peak_split(I.clean_daily_series(spark, data_dir))


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return PK.peak_days(PK.peak_split(I.clean_daily_series(spark, data_dir)))


def peak_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return PK.peak_summary(PK.peak_split(I.clean_daily_series(spark, data_dir)))


def approx_peak_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return PK.approx_peak_threshold(I.clean_all_series(spark, data_dir), DEFAULT)


def peak_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the automatic peak rule and two fixed project sizes would take from each series."""
    return PL.compare_peak_rules(stage(I.clean_all_series(spark, data_dir), "clean-series"))


def approx_peak_threshold_exact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sketched peak thresholds of both feeds against the exact ones."""
    feeds = {"daily": I.clean_daily_series(spark, data_dir), "lines": I.clean_line_series(spark, data_dir)}
    both = [clean.withColumn("feed", F.lit(feed)) for feed, clean in feeds.items()]
    return PL.check_approx_thresholds(stage(both[0].unionByName(both[1]), "clean-series"))


# --- features ---------------------------------------------------------------------------------
def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.calendar_features(I.clean_daily_series(spark, data_dir))


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.trend_features(I.clean_daily_series(spark, data_dir))


def rolling_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rolling_slope(I.clean_daily_series(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.lag_features(I.clean_daily_series(spark, data_dir))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rolling_stats(I.clean_daily_series(spark, data_dir))


def rolling_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rolling_event_counts(I.clean_daily_series(spark, data_dir))


def rolling_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.rolling_event_rates(I.clean_daily_series(spark, data_dir))


def days_since_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.days_since_event(I.clean_daily_series(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.feature_table(I.clean_daily_series(spark, data_dir))


# --- folds and statistical forecasters ------------------------------------------------------------
def fold_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return FO.fold_calendar(I.clean_daily_series(spark, data_dir))


def training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = I.clean_daily_series(spark, data_dir)
    return FO.training_sets(clean, FO.fold_calendar(clean))


def _statistical(spark: SparkSession, data_dir: str, models: tuple[str, ...] = STATISTICAL_MODELS) -> dict:
    clean = stage(I.clean_daily_series(spark, data_dir), "clean-series")
    return ST.forecasts(clean, FO.fold_calendar(clean), models=models)


def _model_rows(spark: SparkSession, data_dir: str, *models: str) -> DataFrame:
    return _statistical(spark, data_dir, models)["predictions"]


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_rows(spark, data_dir, "Naive")


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_rows(spark, data_dir, "Seasonal_Naive")


def forecast_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_rows(spark, data_dir, "MA_7", "MA_14", "MA_30")


def forecast_ses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_rows(spark, data_dir, "SES")


def forecast_tsb(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_rows(spark, data_dir, "TSB")


def forecast_croston_sba(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model_rows(spark, data_dir, "Croston_SBA")


def forecast_tweedie_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of one Tweedie regression over the days of all series."""
    clean = stage(I.clean_daily_series(spark, data_dir), "clean-series")
    return PO.tweedie_regression(clean, FO.fold_calendar(clean))


def forecast_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of a random forest over the days of all series, for each history mode."""
    return LN.forest_tables(spark, data_dir)["predictions"]


def forecast_hurdle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of daily demand as the chance of a sale times its size, for each history mode."""
    return LN.hurdle_tables(spark, data_dir)["predictions"]


def boost_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many boosting rounds were best on validation days, and how many the refit took."""
    return LN.hurdle_tables(spark, data_dir)["stopping"]


def select_history_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return LN.chosen_forecasts(spark, data_dir)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return LE.top_features(LN.source_importances(spark, data_dir))


def feature_group_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return LE.group_importance(LN.source_importances(spark, data_dir))


def stack_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stack of the statistical forecasters and the pooled Tweedie regression, whose
    forecasts are calibrated first."""
    clean = stage(I.clean_daily_series(spark, data_dir), "clean-series")
    folds = stage(FO.fold_calendar(clean), "folds")
    pooled = LE.select_history_mode(stage(PO.tweedie_regression(clean, folds), "pooled-forecasts"))
    bases = ST.forecasts(clean, folds)["predictions"].unionByName(pooled.select("series_id", "model", "test_year", "split", "date", "y_true", "y_pred"))
    return SA.stack_forecast(stage(bases, "base-forecasts"), [*STATISTICAL_MODELS, "TweedieRegression"])


def tune_ses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.tune_ses_table(_statistical(spark, data_dir)["tuned"])


def tune_intermittent(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.tune_intermittent_table(_statistical(spark, data_dir)["tuned"])


def statistical_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of the eight statistical forecasters; writes predictions, metrics,
    settings and the status of series without a kept fold; returns the metrics."""
    bt = BT.statistical_backtest(stage(I.clean_daily_series(spark, data_dir), "clean-series"))
    out = os.path.join(output_dir(spark), "runs", uuid.uuid4().hex)
    sinks.write_result(bt.predictions, out, "statistical_predictions")
    sinks.write_result(bt.settings, out, "statistical_settings")
    sinks.write_result(bt.status, out, "statistical_status")
    sinks.write_result(bt.metrics, out, "statistical_metrics")
    return sinks.read_result(spark, out, "statistical_metrics")


# --- scenario results: ranking, selection, stock policies, diagnostics ------------------------------
def _scenario(spark: SparkSession, data_dir: str, scenario: str = "A_total") -> dict[str, DataFrame]:
    return SC.scenario_tables(spark, data_dir, scenario)


def run_scenario_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario A on total demand; writes every result table under scenario A_total."""
    return _scenario(spark, data_dir, "A_total")["summary"]


def run_scenario_routine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario B on routine demand (project peaks removed); writes its tables under B_routine."""
    return _scenario(spark, data_dir, "B_routine")["summary"]


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _scenario(spark, data_dir, "A_total")
    b = _scenario(spark, data_dir, "B_routine")
    return SC.scenario_comparison(a["summary"], b["summary"], b["peak_summary"])


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir)["ranking"]


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir)["best_model"]


def best_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir)["best_predictions"]


def metric_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return RK.metric_leaderboards(_scenario(spark, data_dir)["ranking"])


def _test_rows(t: dict[str, DataFrame]) -> DataFrame:
    return t["predictions"].where(F.col("split") == "test")


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return DG.actual_vs_forecast(_test_rows(_scenario(spark, data_dir)))


def cumulative_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    best = _scenario(spark, data_dir)["best_predictions"]
    return DG.cumulative_curves(best.where(F.col("split") == "test"))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _scenario(spark, data_dir)
    return DG.residual_histogram(_test_rows(t), t["best_model"])


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _scenario(spark, data_dir)
    return DG.forecast_band(t["best_predictions"].where(F.col("split") == "test"), t["buffers"])


def top_model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _scenario(spark, data_dir)
    return DG.top_model_curves(_test_rows(t), t["ranking"])


def weekly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    best = _scenario(spark, data_dir)["best_predictions"].where(F.col("split") == "test")
    return SK.weekly_resample(best, ["series_id"], ["y_true", "y_pred"])


def residual_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir)["buffers"]


def policy_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir)["policy_kpis"].select("series_id", *SK.POLICY_KPI_COLUMNS)


def best_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir)["best_policy"]


def stock_plan_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir)["stock_plan_daily"]


def stock_plan_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scenario(spark, data_dir)["stock_plan_weekly"]


def policy_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    return SK.policy_leaderboards(_scenario(spark, data_dir)["policy_kpis"], ["series_id"])


def next_quarter_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and stock plan of every active series for the 13 weeks after the data cutoff."""
    return DE.next_quarter_plan(stage(I.clean_all_series(spark, data_dir), "clean-series"), T.read_catalog(spark, data_dir))


def decision_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each year's choices of threshold, forecaster and policy, made beforehand, were worth."""
    return DE.decision_backtest(stage(I.clean_all_series(spark, data_dir), "clean-series"))


# --- outside forecasts ------------------------------------------------------------------------------
def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.forecast_metrics(SU.scored_rows(spark, data_dir))


def focused_score_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.focused_score_health(SU.forecast_metrics(SU.scored_rows(spark, data_dir)))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored rows, written once for the several steps that calibration takes."""
    return stage(SU.scored_rows(spark, data_dir), "scored-submissions")


def choose_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.choose_cut(_scored(spark, data_dir))


def calibration_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.calibration_factor(_scored(spark, data_dir))


def calibrate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.calibrate_submissions(_scored(spark, data_dir))


def submission_policy_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.submission_policy_kpis(stage(SU.calibrate_submissions(_scored(spark, data_dir)), "calibrated-submissions"))


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether outside forecasts beat simple ones that knew no more when they were issued."""
    return VA.value_added(I.latest_submissions(spark, data_dir), stage(I.clean_all_series(spark, data_dir), "clean-series"))


# --- streaming --------------------------------------------------------------------------------------
def lines_daily_demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net quantity per series and sales day, maintained by a stream over
    the invoice-line files of ``data_dir``; rerunning resumes from the checkpoint."""
    base = os.path.join(output_dir(spark), "streams", SC._slug(data_dir), "lines_daily_demand_stream")
    return LS.run_lines_stream(spark, data_dir, base, "invoice_lines*.parquet")


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators import sequence as SQ

    clean = I.clean_daily_series(spark, data_dir)
    return SQ.sequence_windows(clean, FO.fold_calendar(clean))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily test residuals (demand minus forecast) of each series' winner in scenario A."""
    best = _scenario(spark, data_dir)["best_predictions"].where(F.col("split") == "test")
    return DG.residuals(best)
