"""Comparison of rules that tell project peaks from routine demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.columns import demand_class, round_half_up
from .peaks import approx_peak_threshold

#: Decimals that quantities are compared with.
DECIMALS = 6


def compare_peak_rules(clean: DataFrame, sizes: tuple[float, ...] = (50, 100), settings: Settings = DEFAULT) -> DataFrame:
    """What each rule would take from each series: the quantile of its positive days, and each of
    the fixed ``sizes``. A peak is a positive day above the threshold; routine demand is 0 then.
    ``routine_class`` is the demand class of what remains. A series that never sells has no
    threshold and no peaks."""
    rows = clean.select("series_id", "date", F.round("sales_qty", DECIMALS).alias("qty"))
    positive = F.when(F.col("qty") > 0, F.col("qty"))
    exact = rows.groupBy("series_id").agg(F.percentile(positive, F.lit(settings.peak_quantile)).alias("exact"))
    fixed = lambda size: F.when(F.col("exact").isNotNull(), F.lit(float(size)))
    rules = [("positive_sales_gt_P95", F.col("exact")), *((f"manual_override_gt_{s:g}", fixed(s)) for s in sizes)]
    ruled = exact.select("series_id", F.explode(F.array(*[F.struct(F.lit(n).alias("peak_rule"), t.alias("peak_threshold")) for n, t in rules])).alias("rule"))
    is_peak = F.coalesce((F.col("qty") > 0) & (F.col("qty") > F.round("peak_threshold", DECIMALS)), F.lit(False))
    split = rows.join(ruled.select("series_id", "rule.*"), "series_id").select("*", is_peak.alias("is_peak"), F.when(is_peak, 0.0).otherwise(F.col("qty")).alias("routine"))
    sold = lambda value: F.when(F.col("routine") > 0, value)
    agg = split.groupBy("series_id", "peak_rule").agg(
        F.first("peak_threshold").alias("peak_threshold"),
        F.count_if("is_peak").alias("peak_days"),
        F.coalesce(F.sum(F.when(F.col("is_peak"), F.col("qty"))), F.lit(0.0)).alias("peak_total"),
        F.sum("routine").alias("routine_total"),
        F.count("*").alias("days"),
        F.count(sold(F.lit(1))).alias("sold"),
        F.datediff(F.max(sold(F.col("date"))), F.min(sold(F.col("date")))).alias("span"),
        F.var_samp(sold(F.col("routine"))).alias("variance"),
        F.avg(sold(F.col("routine"))).alias("mean"),
    )
    enough, whole = F.col("sold") >= 2, F.col("peak_total") + F.col("routine_total")
    return agg.select(
        "series_id", "peak_rule", "peak_threshold", "peak_days", "peak_total", "routine_total",
        round_half_up(F.when(whole != 0, 100 * F.col("peak_total") / whole), 2).alias("peak_share_pct"),
        round_half_up(100 * (F.col("days") - F.col("sold")) / F.col("days"), 2).alias("routine_zero_pct"),
        demand_class(F.when(enough, F.col("span") / (F.col("sold") - 1)), F.when(enough, F.col("variance") / F.pow("mean", 2))).alias("routine_class"),
    )


def check_approx_thresholds(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each series' sketched peak threshold beside the exact one: where it ranks among the positive
    days, whether that is within the stated error, and the peak days under both. ``clean`` also
    has ``feed``."""
    rows = clean.where(F.round("sales_qty", DECIMALS) > 0).select("series_id", "feed", F.round("sales_qty", DECIMALS).alias("sales_qty"))
    sketched = approx_peak_threshold(rows, settings).select("series_id", F.col("threshold").alias("approx_threshold"))
    exact = rows.groupBy("series_id").agg(F.percentile("sales_qty", F.lit(settings.peak_quantile)).alias("exact_threshold"))
    y, approx = F.col("sales_qty"), F.col("approx_threshold")
    counts = rows.join(sketched, "series_id").join(exact, "series_id").groupBy("series_id", "feed", "approx_threshold", "exact_threshold").agg(
        F.count("*").alias("n_positive"), F.count_if(y < approx).alias("below"), F.count_if(y == approx).alias("equal"),
        F.count_if(y > approx).alias("approx_peak_days"), F.count_if(y > F.round("exact_threshold", DECIMALS)).alias("exact_peak_days"),
    )
    low = F.when(F.col("equal") > 0, F.col("below") + 1)
    ranked = counts.withColumns({"rank_low": low, "rank_high": F.when(F.col("equal") > 0, F.col("below") + F.col("equal"))})
    wanted = settings.peak_quantile * F.col("n_positive")
    error = F.when(low.isNotNull(), F.greatest(F.col("rank_low") - wanted, wanted - F.col("rank_high"), F.lit(0.0)))
    return ranked.withColumn("rank_error", error).select(
        "series_id", "feed", "n_positive", "approx_threshold", "exact_threshold", "rank_low", "rank_high", "rank_error",
        F.coalesce(F.col("rank_error") <= 0.01 * F.col("n_positive") + 1, F.lit(False)).alias("within_bound"), "approx_peak_days", "exact_peak_days",
    )
