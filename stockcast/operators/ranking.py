"""Model ranking and selection per series, from the per-fold metrics table.

Everything is keyed by series: aggregation over a series' folds, then a window
over its models (a series has at most a few dozen models).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, METRIC_COLUMNS, Settings

RANKING_COLUMNS = (
    "series_id",
    "model",
    "model_group",
    "rank",
    *METRIC_COLUMNS,
    "focused_score",
    "n_test_years",
    "history_mode",
    "health_summary",
    "is_fully_healthy",
    "has_full_coverage",
)


def dominant_mode(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent history mode per key; on a tie 'mixed (a/b)' of all modes used."""
    counts = metrics.groupBy(*keys, "history_mode").agg(F.count(F.lit(1)).alias("c"))
    agg = counts.groupBy(*keys).agg(
        F.max("c").alias("top"),
        F.count_if(F.lit(True)).alias("n_modes"),
        F.max_by("history_mode", "c").alias("mode"),
        F.array_sort(F.collect_list("history_mode")).alias("modes"),
        F.collect_list("c").alias("cs"),
    )
    n_top = F.size(F.filter("cs", lambda c: c == F.col("top")))
    return agg.select(
        *keys,
        F.when(n_top > 1, F.concat(F.lit("mixed ("), F.array_join("modes", "/"), F.lit(")")))
        .otherwise(F.col("mode"))
        .alias("history_mode"),
    )


def model_ranking(metrics: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    keys = ["series_id", "model"]
    n_years = len(settings.test_years)
    agg = metrics.groupBy(*keys).agg(
        F.first("model_group").alias("model_group"),
        *[F.avg(c).alias(c) for c in (*METRIC_COLUMNS, "focused_score")],
        F.count_distinct("test_year").alias("n_test_years"),
        F.count_if(F.col("health") == "OK").alias("k_ok"),
        F.count(F.lit(1)).alias("n_folds"),
    )
    agg = agg.join(dominant_mode(metrics, keys), keys)
    k, n = F.col("k_ok"), F.col("n_folds")
    summary = F.when(
        k == n, F.format_string("OK (%d/%d)", k, n)
    ).otherwise(F.format_string("WARN (%d/%d healthy years)", k, n))
    agg = agg.withColumns(
        {
            "health_summary": summary,
            "is_fully_healthy": k == n,
            "has_full_coverage": F.col("n_test_years") >= n_years,
            "n_test_years": F.col("n_test_years").cast("bigint"),
        }
    )
    w = Window.partitionBy("series_id").orderBy(
        F.desc("has_full_coverage"), F.asc_nulls_last(F.round("focused_score", settings.score_decimals)), F.asc("model")
    )
    return agg.withColumn("rank", F.row_number().over(w).cast("int")).select(*RANKING_COLUMNS)


def best_model(ranking: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lowest score among covered healthy models, else covered, else all."""
    level = (
        F.when(F.col("has_full_coverage") & F.col("is_fully_healthy"), 1)
        .when(F.col("has_full_coverage"), 2)
        .otherwise(3)
    )
    tiers = ranking.withColumn("level", level)
    w = Window.partitionBy("series_id")
    tiers = tiers.withColumn("tier", F.min("level").over(w)).where(F.col("level") == F.col("tier"))
    best = tiers.groupBy("series_id").agg(
        F.min(
            F.struct(
                F.coalesce(F.round("focused_score", settings.score_decimals), F.lit(float("inf"))).alias("s"),
                F.col("rank"),
                F.col("model"),
                F.col("focused_score"),
                F.col("tier"),
            )
        ).alias("b")
    )
    return best.select(
        "series_id",
        F.col("b.model").alias("model"),
        F.col("b.focused_score").alias("focused_score"),
        F.col("b.rank").alias("rank"),
        F.col("b.tier").cast("int").alias("selection_tier"),
        (F.col("b.tier") != 1).alias("best_model_is_flagged"),
    )


def best_predictions(predictions: DataFrame, best: DataFrame) -> DataFrame:
    """The winner's validation and test rows of every fold. ``best`` has a row per series; joined
    by series alone, predictions that lie together by series stay where they are."""
    winner = best.select("series_id", F.col("model").alias("winner"))
    return predictions.join(winner, "series_id").where(F.col("model") == F.col("winner")).select(
        "series_id", "model", "test_year", "split", "date", "y_true", "y_pred"
    )


def metric_leaderboards(ranking: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Top models per series on five boards; undefined values last, ties by name."""
    boards = {
        "score": (F.col("focused_score"), True),
        "weekly_wape": (F.col("weekly_wape"), True),
        "abs_bias": (F.abs(F.col("bias_pct")), True),
        "f1": (F.col("f1"), False),
        "ratio_gap": (F.abs(F.col("pred_true_ratio") - 1.0), True),
    }
    parts = []
    d = settings.score_decimals
    for name, (value, asc) in boards.items():
        b = ranking.select(
            "series_id",
            F.lit(name).alias("board"),
            "model",
            value.alias("value"),
            (
                ((F.col("pred_true_ratio") >= 0.9) & (F.col("pred_true_ratio") <= 1.1))
                if name == "ratio_gap"
                else F.lit(None).cast("boolean")
            ).alias("in_band"),
            "under50_rate",
            "under100_rate",
        )
        key = F.round("value", d)
        order = F.asc_nulls_last(key) if asc else F.desc_nulls_last(key)
        w = Window.partitionBy("series_id", "board").orderBy(order, F.asc("model"))
        parts.append(b.withColumn("position", F.row_number().over(w)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.where(F.col("position") <= settings.leaderboard_size)
    return out.select(
        "series_id", "board", F.col("position").cast("int"), "model", "value", "in_band", "under50_rate", "under100_rate"
    )
