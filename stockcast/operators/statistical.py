"""Statistical forecasters for the walk-forward backtest, without Python UDFs.

Each forecaster is flat over the horizon (seasonal naive repeats the last week) and
is a function of aggregates of its history. The smoothers are linear recurrences,
so their final state is a weighted sum of the history:

    SES level    = (1-a)^n * v0 + sum_i a (1-a)^age_i * v_i
    TSB prob.    = (1-b)^n * m/n + sum_i b (1-b)^age_i * [v_i > 0]
    TSB size     = (1-a)^m * u0 + sum_j a (1-a)^r_j * u_j       (positives)
    Croston size = (1-a)^(m-1) * u0 + sum_{j>=1} a (1-a)^r_j * u_j
    Croston gap  = (1-b)^(m-1) + sum_{j>=1} b (1-b)^r_j * g_j

with ``age`` days before the last history day, ``r`` positives after it and ``g``
the gap to the previous sale. One aggregation per (series, fold, history cut)
therefore yields every grid value at once. Histories are the clean rows joined
to a few cut rows per series, so work grows with the data and no series is ever
collected into a single task.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, STATISTICAL_MODELS, Settings
from ..session import stage, task_count

INF = float("inf")

#: What names a history cut.
CUT = ("series_id", "test_year", "purpose")


def _grid_pairs(settings: Settings) -> list[tuple[float, float]]:
    g = settings.intermittent_grid
    return [(a, b) for a in g for b in g]


def history_cuts(folds: DataFrame) -> DataFrame:
    """Three history cuts per fold: ``tune`` (all train days, scored on validation),
    ``val`` (train less its last n_val days when longer) and ``test`` (all days
    before the test span)."""
    shorter = F.when(F.col("n_train") > F.col("n_val"), F.date_sub("train_end", F.col("n_val").cast("int"))).otherwise(F.col("train_end"))

    def cut(purpose: str, hist_end: Column, span: str) -> Column:
        return F.struct(
            F.lit(purpose).alias("purpose"), hist_end.alias("hist_end"),
            F.col(f"{span}_start").alias("hz_start"), F.col(f"{span}_end").alias("hz_end"),
        )

    cuts = F.array(cut("tune", F.col("train_end"), "val"), cut("val", shorter, "val"), cut("test", F.date_sub("test_start", 1), "test"))
    return folds.select("series_id", "test_year", F.inline(cuts))


def _prepared(clean: DataFrame) -> DataFrame:
    """Clean rows with the running count of selling days and the gap in days since
    the previous sale (on selling days after the first)."""
    w = Window.partitionBy("series_id").orderBy("date")
    y = F.col("sales_qty")
    prev_sale = F.max(F.when(y > 0, F.col("date"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return clean.select(
        "series_id",
        "date",
        y.alias("y"),
        F.count_if(y > 0).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumpos"),
        F.when(y > 0, F.datediff(F.col("date"), prev_sale)).alias("gap"),
    )


def history_state(clean: DataFrame, cuts: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Aggregated state of every forecaster and grid value, per history cut."""
    tasks = task_count(clean)
    prep = _prepared(clean.select("series_id", "date", "sales_qty").repartition(tasks, "series_id"))

    def histories(ends: DataFrame) -> DataFrame:
        return prep.join(ends.repartition(tasks, "series_id"), "series_id").where(F.col("date") <= F.col("hist_end"))

    ends = cuts.select(*CUT, "hist_end")
    sales = histories(ends).groupBy(*CUT, "hist_end").agg(F.max("cumpos").alias("m"))
    hist = histories(sales)
    age = F.datediff(F.col("hist_end"), F.col("date"))
    r = F.col("m") - F.col("cumpos")
    y = F.col("y")
    pos = y > 0
    later = F.col("gap").isNotNull()
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("n"),
        F.first("m").alias("m"),
        F.min_by("y", "date").alias("v0"),
        F.max_by("y", "date").alias("last"),
        F.min_by("y", F.when(pos, F.col("date"))).alias("u0"),
    ]
    aggs += [F.max(F.when(age == k, y)).alias(f"s{k}") for k in range(settings.season)]
    aggs += [F.avg(F.when(age < w, y)).alias(f"ma{w}") for w in settings.ma_windows]
    aggs += [F.sum(a * F.pow(1.0 - a, age) * y).alias(f"ses{i}") for i, a in enumerate(settings.ses_alphas)]
    g = settings.intermittent_grid
    aggs += [F.sum(b * F.pow(1.0 - b, age) * pos.cast("double")).alias(f"tp{i}") for i, b in enumerate(g)]
    aggs += [F.sum(F.when(pos, a * F.pow(1.0 - a, r) * y)).alias(f"tz{i}") for i, a in enumerate(g)]
    aggs += [F.sum(F.when(later, a * F.pow(1.0 - a, r) * y)).alias(f"cz{i}") for i, a in enumerate(g)]
    aggs += [F.sum(F.when(later, b * F.pow(1.0 - b, r) * F.col("gap"))).alias(f"cq{i}") for i, b in enumerate(g)]
    st = hist.groupBy(*CUT).agg(*aggs)

    n, m = F.col("n"), F.col("m")
    u0 = F.coalesce(F.col("u0"), F.lit(0.0))
    ses = [F.col(f"ses{i}") + F.pow(1.0 - a, n) * F.col("v0") for i, a in enumerate(settings.ses_alphas)]
    tsb, cro = [], []
    for i, a in enumerate(g):
        tz = F.pow(1.0 - a, m) * u0 + F.coalesce(F.col(f"tz{i}"), F.lit(0.0))
        cz = F.pow(1.0 - a, m - 1) * u0 + F.coalesce(F.col(f"cz{i}"), F.lit(0.0))
        for j, b in enumerate(g):
            tp = F.pow(1.0 - b, n) * (m / n) + F.col(f"tp{j}")
            tsb.append(tz * tp)
            cq = F.pow(1.0 - b, m - 1) + F.coalesce(F.col(f"cq{j}"), F.lit(0.0))
            cro.append(F.when(m > 0, (1.0 - b / 2.0) * cz / cq).otherwise(F.lit(0.0)))
    return st.select(
        "series_id",
        "test_year",
        "purpose",
        "n",
        "last",
        F.array(*[F.col(f"s{k}") for k in range(settings.season)]).alias("season"),
        *[F.col(f"ma{w}") for w in settings.ma_windows],
        F.array(*ses).alias("ses"),
        F.array(*tsb).alias("tsb"),
        F.array(*cro).alias("cro"),
    )


def horizon_rows(clean: DataFrame, cuts: DataFrame) -> DataFrame:
    """Clean days inside each cut's horizon, with the columns of ``cuts`` and the 0-based step ``h``."""
    tasks = task_count(clean)
    days = clean.select("series_id", "date", F.col("sales_qty").alias("y_true")).repartition(tasks, "series_id")
    return (
        days.join(cuts.repartition(tasks, "series_id"), "series_id")
        .where((F.col("date") >= F.col("hz_start")) & (F.col("date") <= F.col("hz_end")))
        .withColumn("h", F.datediff(F.col("date"), F.col("hz_start")))
    )


def _argmin(scores: list[Column], decimals: int) -> Column:
    """0-based index of the lowest score; equal to ``decimals`` places tie to the
    earliest, undefined scores lose, and all undefined gives 0."""
    keyed = [
        F.struct(F.coalesce(F.round(s, decimals), F.lit(INF)).alias("s"), F.lit(i).alias("i"))
        for i, s in enumerate(scores)
    ]
    return F.array_min(F.array(*keyed)).getField("i")


def tune(horizons: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per series and fold, the grid index of SES, TSB and Croston-SBA with the
    lowest validation WAPE, from the ``tune`` cut's horizon with its state, with that WAPE."""
    ns, ng = len(settings.ses_alphas), len(settings.intermittent_grid) ** 2
    y = F.col("y_true")

    def errs(arr: str, k: int) -> list[Column]:
        return [F.sum(F.abs(y - F.element_at(F.col(arr), i + 1))).alias(f"{arr}_e{i}") for i in range(k)]

    sums = horizons.groupBy("series_id", "test_year").agg(
        F.sum(F.abs(y)).alias("abs_y"), *errs("ses", ns), *errs("tsb", ng), *errs("cro", ng)
    )
    den = F.col("abs_y")

    def wapes(arr: str, k: int) -> list[Column]:
        return [F.when(den != 0, F.col(f"{arr}_e{i}") / den) for i in range(k)]

    d = settings.score_decimals
    ws, wt, wc = wapes("ses", ns), wapes("tsb", ng), wapes("cro", ng)
    out = sums.select(
        "series_id",
        "test_year",
        _argmin(ws, d).alias("ses_idx"),
        _argmin(wt, d).alias("tsb_idx"),
        _argmin(wc, d).alias("cro_idx"),
        F.array(*ws).alias("ses_wapes"),
        F.array(*wt).alias("tsb_wapes"),
        F.array(*wc).alias("cro_wapes"),
    )
    return out.select(
        "*",
        F.element_at("ses_wapes", F.col("ses_idx") + 1).alias("ses_wape"),
        F.element_at("tsb_wapes", F.col("tsb_idx") + 1).alias("tsb_wape"),
        F.element_at("cro_wapes", F.col("cro_idx") + 1).alias("cro_wape"),
    ).drop("ses_wapes", "tsb_wapes", "cro_wapes")


def tune_ses_table(tuned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    alphas = F.array(*[F.lit(a) for a in settings.ses_alphas])
    return tuned.select(
        "series_id", "test_year", F.element_at(alphas, F.col("ses_idx") + 1).alias("alpha"),
        F.col("ses_wape").alias("val_wape"),
    )


def tune_intermittent_table(tuned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    pairs = _grid_pairs(settings)
    alphas = F.array(*[F.lit(a) for a, _ in pairs])
    betas = F.array(*[F.lit(b) for _, b in pairs])
    parts = []
    for model, idx, wape in (("TSB", "tsb_idx", "tsb_wape"), ("Croston_SBA", "cro_idx", "cro_wape")):
        parts.append(
            tuned.select(
                "series_id",
                "test_year",
                F.lit(model).alias("model"),
                F.element_at(alphas, F.col(idx) + 1).alias("alpha"),
                F.element_at(betas, F.col(idx) + 1).alias("beta"),
                F.col(wape).alias("val_wape"),
            )
        )
    return parts[0].unionByName(parts[1])


#: Models whose rates are chosen on validation days.
TUNED_MODELS = ("SES", "TSB", "Croston_SBA")


def model_values(settings: Settings = DEFAULT, models: tuple[str, ...] = STATISTICAL_MODELS) -> Column:
    """The named models' forecasts for step ``h`` as an array of (model, y_pred), from the columns
    of :func:`history_state` and :func:`tune`."""
    season_age = F.lit(settings.season - 1) - F.pmod(F.col("h"), F.lit(settings.season))
    season_age = F.when(season_age > F.col("n") - 1, F.lit(0)).otherwise(season_age)
    preds = {
        "Naive": F.col("last"),
        "Seasonal_Naive": F.element_at(F.col("season"), season_age + 1),
        **{f"MA_{w}": F.col(f"ma{w}") for w in settings.ma_windows},
        "SES": F.element_at(F.col("ses"), F.col("ses_idx") + 1),
        "TSB": F.element_at(F.col("tsb"), F.col("tsb_idx") + 1),
        "Croston_SBA": F.element_at(F.col("cro"), F.col("cro_idx") + 1),
    }
    return F.array(
        *[F.struct(F.lit(name).alias("model"), F.coalesce(preds[name], F.lit(0.0)).cast("double").alias("y_pred")) for name in models]
    )


def forecasts(
    clean: DataFrame, folds: DataFrame, settings: Settings = DEFAULT, models: tuple[str, ...] = STATISTICAL_MODELS,
    cuts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Validation and test predictions of the named statistical models, plus the
    tuning tables. Returns ``predictions``, ``tuned``, ``settings``. Rates are tuned
    only if one of the models has some. ``cuts`` replaces :func:`history_cuts`."""
    cuts = history_cuts(folds) if cuts is None else cuts
    state = history_state(clean, cuts, settings)
    tunes = bool(set(models) & set(TUNED_MODELS))
    if tunes:
        state = stage(state, "history-state")
    spans = cuts.select(*CUT, "hz_start", "hz_end")
    tuned = tune(horizon_rows(clean, spans.join(state.where("purpose = 'tune'"), [*CUT])), settings)

    fc = state.where("purpose != 'tune'")
    if tunes:
        tuned = stage(tuned, "tuned-rates")
        fc = fc.join(tuned, ["series_id", "test_year"])
    rows = horizon_rows(clean, spans.where("purpose != 'tune'").join(fc, [*CUT], "left"))
    out = rows.select(
        "series_id", "test_year", F.col("purpose").alias("split"), "date", "y_true", F.explode(model_values(settings, models)).alias("mp")
    )
    predictions = out.select(
        "series_id",
        F.col("mp.model").alias("model"),
        "test_year",
        "split",
        "date",
        "y_true",
        F.col("mp.y_pred").alias("y_pred"),
    )
    return {"predictions": predictions, "tuned": tuned, "settings": model_settings(folds, tuned, settings)}


def model_settings(folds: DataFrame, tuned: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per series, statistical model and fold: fold bounds and parameters
    as JSON text. Statistical models are not calibrated."""
    pairs = _grid_pairs(settings)
    alphas = F.array(*[F.lit(a) for a in settings.ses_alphas])
    ta = F.array(*[F.lit(a) for a, _ in pairs])
    tb = F.array(*[F.lit(b) for _, b in pairs])
    params = {
        "Naive": F.lit("{}"),
        "Seasonal_Naive": F.lit(json.dumps({"season": settings.season})),
        **{f"MA_{w}": F.lit(json.dumps({"window": w})) for w in settings.ma_windows},
        "SES": F.to_json(F.struct(F.element_at(alphas, F.col("ses_idx") + 1).alias("alpha"))),
        "TSB": F.to_json(
            F.struct(
                F.element_at(ta, F.col("tsb_idx") + 1).alias("alpha"), F.element_at(tb, F.col("tsb_idx") + 1).alias("beta")
            )
        ),
        "Croston_SBA": F.to_json(
            F.struct(
                F.element_at(ta, F.col("cro_idx") + 1).alias("alpha"), F.element_at(tb, F.col("cro_idx") + 1).alias("beta")
            )
        ),
    }
    rows = F.array(*[F.struct(F.lit(k).alias("model"), v.alias("params")) for k, v in params.items()])
    joined = folds.join(tuned, ["series_id", "test_year"], "left")
    return joined.select(
        "series_id",
        F.explode(rows).alias("mp"),
        F.lit("full").alias("history_mode"),
        "test_year",
        "train_start",
        "train_end",
        "val_start",
        "val_end",
        "test_start",
        "test_end",
    ).select(
        "series_id",
        F.col("mp.model").alias("model"),
        "history_mode",
        "test_year",
        "train_start",
        "train_end",
        "val_start",
        "val_end",
        "test_start",
        "test_end",
        F.col("mp.params").alias("params"),
        F.lit(None).cast("double").alias("cut_threshold"),
        F.lit(None).cast("double").alias("calibration_factor"),
        F.lit(None).cast("boolean").alias("calibration_applied"),
    )


