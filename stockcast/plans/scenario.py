"""A scenario end to end: clean, (optionally) remove project peaks, profile,
backtest the statistical forecasters, rank, select, score stock policies and
write every result table partitioned by scenario.

Result tables are the interface between stages: predictions and metrics are
written once and read back, which cuts lineage (a lost executor recomputes from
the written files) and lets every later table reuse them without recomputation.
"""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..operators import clean as C
from ..operators import peaks as PK
from ..operators import profile as PR
from ..operators import ranking as RK
from ..operators import stock as SK
from ..session import output_dir, stage, task_count
from ..sources import tables as T
from . import backtest as BT

SCENARIOS = {"A_total": False, "B_routine": True}

SUMMARY_COLUMNS = (
    "series_id",
    "scenario",
    "first_date",
    "last_date",
    "n_days",
    "zero_pct",
    "demand_class",
    "n_models",
    "best_model",
    "best_model_is_flagged",
    "best_focused_score",
    "best_weekly_wape",
    "best_bias_pct",
    "best_f1",
    "chosen_policy",
    "chosen_balance_score",
)


def _write(df: DataFrame, out: str, name: str, scenario: str) -> DataFrame:
    """Replace the scenario's own folder of a table, also by an empty result, and read it."""
    path = os.path.join(out, name, f"scenario={scenario}")
    rows = df.drop("scenario")
    rows.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def run_scenario(
    raw_daily: DataFrame, scenario: str, out_dir: str, use_peak_segmentation: bool, settings: Settings = DEFAULT
) -> dict[str, DataFrame]:
    """Run one scenario and return its result tables (read back from ``out_dir``)."""
    t: dict[str, DataFrame] = {}
    t["cleaning_audit"] = _write(C.cleaning_audit(raw_daily, settings), out_dir, "cleaning_audit", scenario)
    clean = _write(C.clean_daily(raw_daily, settings), out_dir, "clean_series", scenario)
    if use_peak_segmentation:
        days = clean.repartition(task_count(clean), "series_id")
        split = stage(PK.peak_split(days, settings, keep=clean.drop("series_id", "date", "sales_qty").columns), "peak-split")
        t["peak_days"] = _write(PK.peak_days(split), out_dir, "peak_days", scenario)
        t["peak_summary"] = _write(PK.peak_summary(split), out_dir, "peak_summary", scenario)
        clean = _write(PK.routine_series(split, clean.columns), out_dir, "routine_series", scenario)
    t["clean"] = clean
    t["profile"] = _write(PR.series_profile(clean, settings), out_dir, "series_profile", scenario)
    t["yearly_profile"] = _write(PR.yearly_profile(clean, settings), out_dir, "yearly_profile", scenario)

    bt = BT.statistical_backtest(clean, settings)
    t["folds"] = _write(bt.folds, out_dir, "folds", scenario)
    t["predictions"] = _write(bt.predictions, out_dir, "predictions", scenario)
    t["settings"] = _write(bt.settings, out_dir, "settings", scenario)
    t["status"] = _write(bt.status, out_dir, "status", scenario)
    t["metrics"] = _write(bt.metrics, out_dir, "metrics", scenario)
    t["tuned"] = bt.tuned

    t["ranking"] = _write(RK.model_ranking(t["metrics"], settings), out_dir, "ranking", scenario)
    t["best_model"] = _write(RK.best_model(t["ranking"], settings), out_dir, "best_model", scenario)
    t["best_predictions"] = _write(
        RK.best_predictions(bt.predictions, t["best_model"]), out_dir, "best_predictions", scenario
    )
    keys = ["series_id"]
    best = t["best_predictions"]
    t["buffers"] = _write(SK.residual_buffers(best.where(F.col("split") == "val"), keys), out_dir, "buffers", scenario)
    best_test = best.where(F.col("split") == "test")
    kpis = SK.policy_kpis(best_test, t["buffers"], keys, settings)
    t["policy_kpis"] = _write(kpis, out_dir, "policy_kpis", scenario)
    t["best_policy"] = _write(SK.best_policy(t["policy_kpis"], keys, settings), out_dir, "best_policy", scenario)
    daily = SK.stock_plan_daily(best_test, t["buffers"], t["best_policy"], keys)
    t["stock_plan_daily"] = _write(daily, out_dir, "stock_plan_daily", scenario)
    t["stock_plan_weekly"] = _write(SK.stock_plan_weekly(t["stock_plan_daily"], keys), out_dir, "stock_plan_weekly", scenario)
    t["summary"] = _write(run_summary(t, scenario), out_dir, "run_summary", scenario)
    return t


def run_summary(t: dict[str, DataFrame], scenario: str) -> DataFrame:
    """One row per series with a winner: profile span and class, number of models
    ranked, the winner with its mean metrics, and the chosen stock policy."""
    n_models = t["ranking"].groupBy("series_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_models"))
    best = t["best_model"].select("series_id", F.col("model").alias("best_model"), "best_model_is_flagged")
    means = t["ranking"].select(
        "series_id",
        F.col("model").alias("best_model"),
        F.col("focused_score").alias("best_focused_score"),
        F.col("weekly_wape").alias("best_weekly_wape"),
        F.col("bias_pct").alias("best_bias_pct"),
        F.col("f1").alias("best_f1"),
    )
    prof = t["profile"].select("series_id", "first_date", "last_date", "n_days", "zero_pct", "demand_class")
    pol = t["best_policy"].select(
        "series_id", F.col("policy").alias("chosen_policy"), F.col("balance_score").alias("chosen_balance_score")
    )
    out = (
        best.join(means, ["series_id", "best_model"])
        .join(prof, "series_id", "left")
        .join(n_models, "series_id", "left")
        .join(pol, "series_id", "left")
        .withColumn("scenario", F.lit(scenario))
    )
    return out.select(*SUMMARY_COLUMNS)


def scenario_comparison(total: DataFrame, routine: DataFrame, peaks: DataFrame) -> DataFrame:
    """Both scenarios' winners and policies side by side with the peak share; the
    scores target different demand and are not compared."""
    a = total.select(
        "series_id",
        F.col("best_model").alias("best_model_total"),
        F.col("best_focused_score").alias("score_total"),
        F.col("chosen_policy").alias("policy_total"),
        F.col("chosen_balance_score").alias("balance_total"),
    )
    b = routine.select(
        "series_id",
        F.col("best_model").alias("best_model_routine"),
        F.col("best_focused_score").alias("score_routine"),
        F.col("chosen_policy").alias("policy_routine"),
        F.col("chosen_balance_score").alias("balance_routine"),
    )
    both = a.join(b, "series_id", "full_outer").join(
        peaks.select("series_id", "peak_share_pct", "peak_days"), "series_id", "left"
    )
    return both.select(
        "series_id",
        "best_model_total",
        "best_model_routine",
        "score_total",
        "score_routine",
        "policy_total",
        "policy_routine",
        "balance_total",
        "balance_routine",
        "peak_share_pct",
        "peak_days",
    )


_RUNS: dict[tuple, dict[str, DataFrame]] = {}
_LOCK = threading.Lock()


def scenario_tables(spark: SparkSession, data_dir: str, scenario: str = "A_total", settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """Result tables of a scenario over ``data_dir``, run once per session, data folder and
    settings and then served from the written tables. Changed input files give a new run.
    Each run writes to a folder of its own, so none takes away what another still reads."""
    state = input_state(spark, data_dir)
    key = (spark.sparkContext.applicationId, state, scenario, settings)
    with _LOCK:
        if key not in _RUNS:
            out = os.path.join(output_dir(spark), "scenarios", _slug(data_dir), f"{state}-{uuid.uuid4().hex}")
            raw = T.read_daily_demand(spark, data_dir)
            _RUNS[key] = run_scenario(raw, scenario, out, SCENARIOS[scenario], settings)
        return _RUNS[key]


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A digest of the names, sizes and times of the daily extract's files, made by Spark."""
    files = T.read_daily_demand(spark, data_dir).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    )
    count, mixed = files.distinct().agg(F.count("*"), F.bit_xor("file")).first()
    return f"{count}-{(mixed or 0) & (1 << 64) - 1:016x}"


def _slug(path: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in os.path.abspath(path)).strip("_")
