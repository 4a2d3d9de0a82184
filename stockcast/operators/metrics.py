"""Forecast accuracy metrics, the focused score and the health flag.

:func:`evaluate` computes the fifteen metrics of every group in one shuffle: rows
are hash-partitioned by the group keys once; the ranking for the top-n capture and
the week and month sums are window aggregates inside that partitioning, and the
final aggregation needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, METRIC_COLUMNS, Settings
from ..functions.columns import focused_score, health_flag, month_end, week_end


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def evaluate(
    rows: DataFrame,
    keys: list[str],
    settings: Settings = DEFAULT,
    week_col: str | None = None,
    month_col: str | None = None,
) -> DataFrame:
    """Fifteen metrics and ``n_obs`` per group of ``keys``.

    ``rows`` holds ``date``, ``y_true`` and ``y_pred``; forecasts are clipped at 0.
    Weeks run Monday to Sunday and months are calendar months unless the caller
    names its own period columns.
    """
    y = F.col("y_true")
    p = F.greatest(F.col("y_pred"), F.lit(0.0))
    wk = F.col(week_col) if week_col else week_end("date")
    mo = F.col(month_col) if month_col else month_end("date")
    base = rows.select(*keys, "date", y.alias("y"), p.alias("p"), wk.alias("_wk"), mo.alias("_mo"))
    by_week = Window.partitionBy(*keys, "_wk")
    by_month = Window.partitionBy(*keys, "_mo")
    ranked = Window.partitionBy(*keys).orderBy(F.desc("y"), F.desc("date"))
    staged = base.select(
        "*",
        F.sum("y").over(by_week).alias("_yw"),
        F.sum("p").over(by_week).alias("_pw"),
        (F.col("date") == F.min("date").over(by_week)).alias("_wfirst"),
        F.sum("y").over(by_month).alias("_ym"),
        F.sum("p").over(by_month).alias("_pm"),
        (F.col("date") == F.min("date").over(by_month)).alias("_mfirst"),
        F.row_number().over(ranked).alias("_rank"),
    )
    Yc, Pc = F.col("y"), F.col("p")
    err = F.abs(Yc - Pc)
    top = F.col("_rank") <= settings.top_n
    occ = Pc > settings.occurrence_threshold
    agg = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sum(err).alias("_abs_err"),
        F.sum(F.abs(Yc)).alias("_abs_y"),
        F.sum(F.when(F.col("_wfirst"), F.abs(F.col("_yw") - F.col("_pw")))).alias("_w_err"),
        F.sum(F.when(F.col("_wfirst"), F.abs(F.col("_yw")))).alias("_w_y"),
        F.sum(F.when(F.col("_mfirst"), F.abs(F.col("_ym") - F.col("_pm")))).alias("_m_err"),
        F.sum(F.when(F.col("_mfirst"), F.abs(F.col("_ym")))).alias("_m_y"),
        F.avg(err).alias("mae"),
        F.sqrt(F.avg(F.pow(Yc - Pc, 2))).alias("rmse"),
        F.sum(Yc).alias("_sy"),
        F.sum(Pc).alias("_sp"),
        F.count_if((Yc > 0) & occ).alias("_tp"),
        F.count_if(occ).alias("_pp"),
        F.count_if(Yc > 0).alias("_ap"),
        F.sum(F.when(top, Pc)).alias("_cap_p"),
        F.sum(F.when(top, Yc)).alias("_cap_y"),
        F.count_if(Yc >= settings.big_day).alias("_n50"),
        F.count_if((Yc >= settings.big_day) & (Pc < Yc)).alias("_u50"),
        F.avg(F.when(Yc >= settings.big_day, err)).alias("peak_mae_50"),
        F.count_if(Yc >= settings.huge_day).alias("_n100"),
        F.count_if((Yc >= settings.huge_day) & (Pc < Yc)).alias("_u100"),
        F.avg(F.when(Yc >= settings.huge_day, err)).alias("peak_mae_100"),
    )
    precision = F.coalesce(_ratio(F.col("_tp").cast("double"), F.col("_pp")), F.lit(0.0))
    recall = F.coalesce(_ratio(F.col("_tp").cast("double"), F.col("_ap")), F.lit(0.0))
    out = agg.select(
        *keys,
        _ratio(F.col("_abs_err"), F.col("_abs_y")).alias("wape"),
        _ratio(F.col("_w_err"), F.col("_w_y")).alias("weekly_wape"),
        _ratio(F.col("_m_err"), F.col("_m_y")).alias("monthly_wape"),
        "mae",
        "rmse",
        _ratio(100.0 * (F.col("_sp") - F.col("_sy")), F.col("_sy")).alias("bias_pct"),
        _ratio(F.col("_sp"), F.col("_sy")).alias("pred_true_ratio"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.coalesce(_ratio(2.0 * precision * recall, precision + recall), F.lit(0.0)).alias("f1"),
        _ratio(F.col("_cap_p"), F.col("_cap_y")).alias("top_n_capture"),
        _ratio(F.col("_u50").cast("double"), F.col("_n50")).alias("under50_rate"),
        _ratio(F.col("_u100").cast("double"), F.col("_n100")).alias("under100_rate"),
        "peak_mae_50",
        "peak_mae_100",
        F.col("n_obs").cast("bigint"),
    )
    return out.select(*keys, *[F.col(c).cast("double") for c in METRIC_COLUMNS], "n_obs")


def with_score_and_health(metrics: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return metrics.withColumns(
        {"focused_score": focused_score(), "health": health_flag("pred_true_ratio", settings)}
    )
