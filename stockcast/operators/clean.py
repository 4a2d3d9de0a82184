"""Cleaning: turn raw daily extracts and invoice lines into gap-free daily series.

Design for scale: every series is bounded by the calendar (one row per day), so a
window partitioned by ``series_id`` never holds more than the days of one series,
however many rows arrive. Line-level data, where one series can hold a large share
of all rows, is first deduplicated by ``line_id`` and then summed per series and
day with map-side partial aggregation, before any per-series window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CLEAN_COLUMNS, COVARIATES, DEFAULT, INT_COVARIATES, Settings
from ..functions.columns import public_holiday
from ..session import task_count
from ..sources.tables import validate_and_cast


def dedupe_last(raw: DataFrame) -> DataFrame:
    """Keep per series and date the row with the highest ``seq``; also count the
    raw rows that shared the date (``n_copies``)."""
    payload = ["sales_qty", *COVARIATES]
    # Hash-partitioning by series once serves both this grouping (a subset of
    # its keys) and every later per-series window, so the rows shuffle once.
    # Repeated rows are few, so little is lost by not combining them map-side.
    kept = raw.repartition(task_count(raw), "series_id").groupBy("series_id", "date").agg(
        F.max_by(F.struct(*payload), "seq").alias("kept"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return kept.select("series_id", "date", "n_copies", *[F.col(f"kept.{c}").alias(c) for c in payload])


def _fill_and_densify(rows: DataFrame, cutoff: dt.date, fill_covariates: bool = True) -> DataFrame:
    """Fill covariates forward (else with the series' first known value, else 0),
    then add every missing day up to the next row, stopping at the cutoff.

    Gap days are generated from the row before them with ``sequence``; they carry
    that row's filled covariates, which equals a forward fill over the dense
    series, and sales 0. Rows after the cutoff still feed the fills, then drop.
    """
    w = Window.partitionBy("series_id").orderBy("date")
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {}
    for c in COVARIATES:
        typ = "int" if c in INT_COVARIATES else "double"
        if fill_covariates:
            filled[c] = F.coalesce(
                F.last(c, True).over(w_run), F.first(c, True).over(w_all), F.lit(0)
            ).cast(typ)
        else:
            filled[c] = F.coalesce(F.col(c), F.lit(0)).cast(typ)
    cut = F.lit(cutoff)
    staged = rows.select(
        "series_id",
        "date",
        F.greatest(F.coalesce(F.col("sales_qty"), F.lit(0.0)), F.lit(0.0)).alias("sales_qty"),
        F.lead("date").over(w).alias("next_date"),
        *[v.alias(k) for k, v in filled.items()],
    ).where(F.col("date") <= cut)
    last_day = F.least(F.coalesce(F.date_sub("next_date", 1), F.col("date")), cut)
    dense = staged.select(
        "*", F.posexplode(F.sequence(F.col("date"), last_day)).alias("offset", "day")
    )
    return dense.select(
        "series_id",
        F.col("day").alias("date"),
        F.when(F.col("offset") == 0, F.col("sales_qty")).otherwise(F.lit(0.0)).alias("sales_qty"),
        *COVARIATES,
        public_holiday("day").alias("is_public_holiday"),
    )


def clean_daily(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean a raw daily extract (see :func:`validate_and_cast` for the schema)."""
    kept = dedupe_last(validate_and_cast(raw))
    return _fill_and_densify(kept, settings.cutoff).select(*CLEAN_COLUMNS)


def cleaning_audit(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per series: rows in, duplicates dropped, days added, nulls filled, negatives
    clipped, days cut and rows out. Only per-series aggregates, no densified rows."""
    kept = dedupe_last(validate_and_cast(raw))
    per = kept.groupBy("series_id").agg(
        F.sum("n_copies").alias("rows_in"),
        F.count(F.lit(1)).alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("sales_qty").isNull()).alias("null_qty_filled"),
        F.count_if(F.col("sales_qty") < 0).alias("negatives_clipped"),
    )
    cut = F.lit(settings.cutoff)
    span = F.datediff("last_date", "first_date") + 1
    rows_out = F.greatest(F.datediff(F.least("last_date", cut), "first_date") + 1, F.lit(0))
    return per.select(
        "series_id",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        (F.col("rows_in") - F.col("n_dates")).cast("bigint").alias("duplicates_dropped"),
        (span - F.col("n_dates")).cast("bigint").alias("days_added"),
        F.col("null_qty_filled").cast("bigint").alias("null_qty_filled"),
        F.col("negatives_clipped").cast("bigint").alias("negatives_clipped"),
        F.greatest(F.datediff("last_date", cut), F.lit(0)).cast("bigint").alias("days_cut"),
        rows_out.cast("bigint").alias("rows_out"),
    )


def latest_lines(lines: DataFrame) -> DataFrame:
    """Each invoice line in its latest loaded version (replayed copies count once)."""
    latest = lines.groupBy("line_id").agg(
        F.max_by(F.struct("series_id", "sold_at", "sales_qty", "doc_type"), "loaded_at").alias("v"),
        F.max("loaded_at").alias("loaded_at"),
    )
    return latest.select(
        "line_id",
        F.col("v.series_id").alias("series_id"),
        F.col("v.sold_at").alias("sold_at"),
        F.col("v.sales_qty").alias("sales_qty"),
        F.col("v.doc_type").alias("doc_type"),
        "loaded_at",
    )


def lines_daily_totals(lines: DataFrame) -> DataFrame:
    """Signed net quantity and line count per series and sales day, each line once
    in its latest version; null quantities count as 0."""
    return (
        latest_lines(lines)
        .groupBy("series_id", F.to_date("sold_at").alias("date"))
        .agg(
            F.sum(F.coalesce(F.col("sales_qty"), F.lit(0.0))).alias("sales_qty"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )


def calendar_covariates(calendar: DataFrame) -> DataFrame:
    """The holiday calendar as covariates keyed by date. It holds one row per
    calendar day, so it is bounded by the span of dates and safe to broadcast."""
    return F.broadcast(
        calendar.select(
            F.col("cal_date").alias("date"),
            F.col("is_religious_holiday").cast("int").alias("cal_religious"),
            F.col("pre_holiday_3d").cast("int").alias("cal_pre"),
            F.col("post_holiday_3d").cast("int").alias("cal_post"),
            F.col("is_covid_period").cast("int").alias("cal_covid"),
            F.col("is_public_holiday").cast("int").alias("cal_public"),
        )
    )


def clean_lines(lines: DataFrame, calendar: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean daily series of line-fed series: daily net totals, densified, clipped
    at 0, cut, with calendar covariates from the holiday calendar."""
    daily = lines_daily_totals(lines).select(
        "series_id",
        "date",
        "sales_qty",
        *[F.lit(None).cast("int" if c in INT_COVARIATES else "double").alias(c) for c in COVARIATES],
    )
    daily = daily.repartition(task_count(lines), "series_id")
    dense = _fill_and_densify(daily, settings.cutoff, fill_covariates=False).select(
        "series_id", "date", "sales_qty"
    )
    cal = calendar_covariates(calendar)
    joined = dense.join(cal, "date", "left")
    return joined.select(
        "series_id",
        "date",
        "sales_qty",
        F.coalesce("cal_religious", F.lit(0)).alias("is_religious_holiday"),
        F.coalesce("cal_pre", F.lit(0)).alias("pre_holiday_3d"),
        F.coalesce("cal_post", F.lit(0)).alias("post_holiday_3d"),
        F.lit(0.0).alias("production_plan"),
        F.lit(0.0).alias("stock_proxy"),
        F.coalesce("cal_covid", F.lit(0)).alias("is_covid_period"),
        F.coalesce("cal_public", public_holiday("date")).alias("is_public_holiday"),
    )


def latest_submissions(subs: DataFrame) -> DataFrame:
    """The outside forecast in force per series, source and target day: latest
    ``issued_at``, then highest ``submission_id``. NaN becomes null."""
    latest = subs.groupBy("series_id", "source", "target_date").agg(
        F.max_by(
            F.struct("y_pred", "issued_at", "submission_id"), F.struct("issued_at", "submission_id")
        ).alias("v")
    )
    return latest.select(
        "series_id",
        "source",
        "target_date",
        F.when(F.isnan("v.y_pred"), F.lit(None).cast("double")).otherwise(F.col("v.y_pred")).alias("y_pred"),
        F.col("v.issued_at").alias("issued_at"),
        F.col("v.submission_id").alias("submission_id"),
    )
