"""Profiling of clean daily series: span and totals, intermittency, per-year
summaries and the distribution tables behind the usual demand charts.

All are ``groupBy`` aggregations keyed by series (and year or month), so Spark
combines partial aggregates map-side before the shuffle. Exact quantiles use
``percentile``, whose buffer per group is bounded by the days of one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bin_of
from ..config import DEFAULT, Settings
from ..functions.columns import demand_class, round_half_up



def series_profile(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    Y = F.col("sales_qty")
    base = clean.groupBy("series_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("sales_qty").alias("total_qty"),
        F.avg("sales_qty").alias("mean_qty"),
        F.median("sales_qty").alias("median_qty"),
        F.max("sales_qty").alias("max_qty"),
        F.count_if(Y == 0).alias("zero_days"),
        F.count_if(Y > 0).alias("positive_days"),
        F.count_if(Y >= settings.big_day).alias("days_ge_50"),
        F.count_if(Y >= settings.huge_day).alias("days_ge_100"),
        # ADI and CV² from positive days, in the same pass.
        F.min(F.when(Y > 0, F.col("date"))).alias("first_pos"),
        F.max(F.when(Y > 0, F.col("date"))).alias("last_pos"),
        F.var_samp(F.when(Y > 0, Y)).alias("var_pos"),
        F.avg(F.when(Y > 0, Y)).alias("mean_pos"),
    )
    n_pos = F.col("positive_days")
    adi = F.when(n_pos >= 2, F.datediff("last_pos", "first_pos") / (n_pos - 1))
    cv2 = F.when(n_pos >= 2, F.col("var_pos") / F.pow("mean_pos", 2))
    return base.select(
        "series_id",
        "first_date",
        "last_date",
        F.col("n_days").cast("bigint"),
        F.col("total_qty").cast("double"),
        F.col("mean_qty").cast("double"),
        F.col("median_qty").cast("double"),
        F.col("max_qty").cast("double"),
        F.col("zero_days").cast("bigint"),
        F.col("positive_days").cast("bigint"),
        round_half_up(100.0 * F.col("zero_days") / F.col("n_days"), 2).alias("zero_pct"),
        round_half_up(100.0 * F.col("positive_days") / F.col("n_days"), 2).alias("positive_pct"),
        round_half_up(adi, 3).alias("adi"),
        round_half_up(cv2, 3).alias("cv2"),
        demand_class(adi, cv2).alias("demand_class"),
        F.col("days_ge_50").cast("bigint"),
        F.col("days_ge_100").cast("bigint"),
    )


def yearly_profile(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    Y = F.col("sales_qty")
    agg = clean.groupBy("series_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("sales_qty").alias("total_qty"),
        F.avg("sales_qty").alias("mean_qty"),
        F.median("sales_qty").alias("median_qty"),
        F.max("sales_qty").alias("max_qty"),
        F.count_if(Y == 0).alias("zero_days"),
        F.count_if(Y >= settings.big_day).alias("days_ge_50"),
        F.count_if(Y >= settings.huge_day).alias("days_ge_100"),
    )
    return agg.select(
        "series_id",
        F.col("year").cast("int"),
        F.col("n_days").cast("bigint"),
        "total_qty",
        round_half_up("mean_qty", 2).alias("mean_qty"),
        F.col("median_qty").cast("double"),
        "max_qty",
        round_half_up(100.0 * F.col("zero_days") / F.col("n_days"), 2).alias("zero_pct"),
        F.col("days_ge_50").cast("bigint"),
        F.col("days_ge_100").cast("bigint"),
    )


def demand_class_mix(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Series count and volume per (site, product group, demand class)."""
    per = series_profile(clean).select("series_id", "demand_class", "total_qty")
    cat = catalog.select(
        "series_id", F.upper(F.trim(F.col("site_code"))).alias("site"), "product_group"
    )
    tagged = per.join(cat, "series_id")
    mix = tagged.groupBy("site", "product_group", "demand_class").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("total_qty").alias("total_qty")
    )
    group = Window.partitionBy("site", "product_group")
    return mix.select(
        "site",
        "product_group",
        "demand_class",
        F.col("n_series").cast("bigint"),
        "total_qty",
        (100.0 * F.col("n_series") / F.sum("n_series").over(group)).alias("share_pct"),
    )


def monthly_demand(clean: DataFrame) -> DataFrame:
    return clean.groupBy("series_id", F.last_day("date").alias("month_end")).agg(
        F.sum("sales_qty").alias("total_qty"), F.count(F.lit(1)).cast("bigint").alias("n_days")
    )


def equal_width_histogram(df: DataFrame, keys: list[str], value: str, bins: int) -> DataFrame:
    """Histogram of ``value`` per key in ``bins`` equal-width bins over its own range
    (widened by 0.5 each side when the range is a point); all bins are emitted."""
    rng = df.groupBy(*keys).agg(F.min(value).alias("lo0"), F.max(value).alias("hi0"))
    rng = rng.select(
        *keys,
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    binned = (
        df.join(rng, keys)
        .select(
            *keys,
            bin_of(F.col(value), F.col("lo"), F.col("width"), F.lit(bins)).alias("bin"),
        )
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n_days"))
    )
    spine = rng.select(*keys, "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spine.join(binned, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
    )


def demand_histogram(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    Y = F.col("sales_qty")
    return equal_width_histogram(clean.where(Y > 0), ["series_id"], "sales_qty", settings.histogram_bins)


def yearly_box_stats(clean: DataFrame) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outliers per series and year. Quantiles and
    whiskers are window aggregates over the (series, year) partition, so the rows
    are shuffled once and never joined back to their own summary."""
    Y = F.col("sales_qty")
    grp = Window.partitionBy("series_id", "year")
    q = F.percentile("sales_qty", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    rows = clean.select("series_id", F.year("date").cast("int").alias("year"), "sales_qty").withColumn(
        "q", q.over(grp)
    )
    iqr = F.col("q")[2] - F.col("q")[0]
    lo_fence = F.col("q")[0] - 1.5 * iqr
    hi_fence = F.col("q")[2] + 1.5 * iqr
    rows = rows.withColumns(
        {
            "whisker_lo": F.min(F.when(Y >= lo_fence, Y)).over(grp),
            "whisker_hi": F.max(F.when(Y <= hi_fence, Y)).over(grp),
        }
    )
    outside = (Y < F.col("whisker_lo")) | (Y > F.col("whisker_hi"))
    agg = rows.groupBy("series_id", "year").agg(
        F.first("q").alias("q"),
        F.first("whisker_lo").alias("whisker_lo"),
        F.first("whisker_hi").alias("whisker_hi"),
        F.count_if(outside).alias("n_outliers"),
        F.max(F.when(outside, Y)).alias("max_outlier"),
    )
    return agg.select(
        "series_id",
        "year",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "whisker_lo",
        "whisker_hi",
        F.col("n_outliers").cast("bigint"),
        "max_outlier",
    )


def demand_size_bands(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    Y = F.col("sales_qty")
    band = (
        F.when(Y < settings.big_day, "lt50").when(Y < settings.huge_day, "50to100").otherwise("ge100")
    )
    return clean.groupBy("series_id", F.year("date").cast("int").alias("year"), band.alias("band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"), F.sum("sales_qty").alias("total_qty")
    )
