"""Model features of clean daily series: calendar, trend, lags, rolling statistics,
event counts and rates, and days since the last event.

Every window uses the one specification ``partitionBy(series_id).orderBy(date)``,
so all features share a single shuffle and sort. Rolling statistics are not
sliding frames (which Spark recomputes over their whole width for every row):
they are differences of exact running sums and a sparse table of maxima, so each
costs O(1) per row. A series is bounded by its days, so
one partition never holds more than a single series' calendar. Row frames are
valid because the clean series is gap-free (row offset = day offset).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import COVARIATES, DEFAULT, LAGS, RATE_WINDOWS, ROLL_WINDOWS, SLOPE_WINDOWS, Settings
from ..functions.columns import public_holiday


def _w():
    return Window.partitionBy("series_id").orderBy("date")


def with_index(clean: DataFrame) -> DataFrame:
    """Add ``t``, the 0-based day index within the series."""
    return clean.withColumn("t", (F.row_number().over(_w()) - 1).cast("int"))


def calendar_columns(date: str = "date") -> dict[str, Column]:
    d = F.col(date)
    week = F.weekofyear(d)
    wd = F.weekday(d)
    two_pi = 2.0 * math.pi
    cols: dict[str, Column] = {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "week_of_year": week.cast("int"),
        "weekday": wd.cast("int"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "is_weekend": F.when(wd >= 5, 1).otherwise(0).cast("int"),
        "is_sunday": F.when(wd == 6, 1).otherwise(0).cast("int"),
        "is_month_start": F.when(F.dayofmonth(d) == 1, 1).otherwise(0).cast("int"),
        "is_month_end": F.when(d == F.last_day(d), 1).otherwise(0).cast("int"),
        "is_public_holiday": public_holiday(d),
        "month_sin": F.sin(two_pi * F.month(d) / 12.0),
        "month_cos": F.cos(two_pi * F.month(d) / 12.0),
        "week_sin": F.sin(two_pi * week / 52.0),
        "week_cos": F.cos(two_pi * week / 52.0),
        "weekday_sin": F.sin(two_pi * wd / 7.0),
        "weekday_cos": F.cos(two_pi * wd / 7.0),
    }
    for k in (1, 2, 3):
        cols[f"doy_sin_{k}"] = F.sin(two_pi * k * F.dayofyear(d) / 365.25)
        cols[f"doy_cos_{k}"] = F.cos(two_pi * k * F.dayofyear(d) / 365.25)
    return cols


def calendar_features(clean: DataFrame) -> DataFrame:
    return clean.select("series_id", "date", *[c.alias(n) for n, c in calendar_columns().items()])


def trend_columns(settings: Settings = DEFAULT) -> dict[str, Column]:
    return {
        "regime_t": F.when(F.col("date") >= F.lit(settings.regime_date), F.col("t")).otherwise(0).cast("int")
    }


def trend_features(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return with_index(clean).select("series_id", "date", "t", *[c.alias(n) for n, c in trend_columns(settings).items()])


# Quantities are scaled to integers so that running sums, differences of running
# sums and the variance numerator are exact for up to six decimals. The scaled
# quantity and its running sum are bigint (exact below 3e9 per day); squares and
# index-weighted sums need decimal(38, 0).
SCALE = 10**6
_EXACT = "decimal(38,0)"
_LONG = "bigint"
_MAX_LEVEL = 8  # 2**8 = 256 <= 365, the longest window


def exact_running(indexed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add running sums (scaled quantity, its square, index times quantity), running
    event counts and the sparse-table maxima ``_m{k}`` (max of 2**k rows starting
    at the row). Every later rolling statistic is a difference of two lags of
    these columns, so it costs O(1) per row whatever the window width."""
    w = _w()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    yi = F.round(F.col("sales_qty") * SCALE).cast(_LONG)
    staged = indexed.withColumn("_yi", yi)
    big = F.col("_yi").cast(_EXACT)
    cols = {
        "_cs": F.sum("_yi").over(run),
        "_cq": F.sum(big * big).over(run),
        "_cty": F.sum(big * F.col("t").cast(_EXACT)).over(run),
    }
    for name, cond in _events(settings).items():
        cols[f"_cc_{name}"] = F.count_if(cond).over(run)
    staged = staged.withColumns(cols).withColumn("_m0", F.col("sales_qty"))
    for k in range(1, _MAX_LEVEL + 1):
        prev = F.col(f"_m{k - 1}")
        staged = staged.withColumn(f"_m{k}", F.greatest(prev, F.lead(prev, 2 ** (k - 1)).over(w)))
    return staged


def _window_diff(col: str, n: int, end_lag: int) -> Column:
    """Sum of a running column over the n rows ending ``end_lag`` rows back
    (partial at the start of the series)."""
    w = _w()
    upper = F.lag(col, end_lag).over(w) if end_lag else F.col(col)
    lower = F.lag(col, n + end_lag).over(w)
    return upper - F.coalesce(lower, F.lit(0).cast(_EXACT if col in ("_cq", "_cty") else _LONG))


def _scaled(c: Column) -> Column:
    return c.cast("double") / SCALE


def slope_columns() -> dict[str, Column]:
    """OLS slope of sales on t over the w days ending today, from exact sums:
    (w * sum(t*y) - sum(t) * sum(y)) / (w^2 (w^2 - 1) / 12)."""
    cols: dict[str, Column] = {}
    t = F.col("t").cast(_EXACT)
    for n in SLOPE_WINDOWS:
        sy = _window_diff("_cs", n, 0).cast(_EXACT)
        sty = _window_diff("_cty", n, 0)
        st = F.lit(n) * t - F.lit(n * (n - 1) // 2)
        num = F.lit(n).cast(_EXACT) * sty - st.cast(_EXACT) * sy
        den = n * n * (n * n - 1) / 12.0
        cols[f"slope_{n}"] = F.when(F.col("t") + 1 >= n, _scaled(num) / den)
    return cols


def rolling_slope(clean: DataFrame) -> DataFrame:
    w = _w()
    staged = exact_running(with_index(clean))
    staged = staged.select("series_id", "date", "t", *[c.alias(n) for n, c in slope_columns().items()])
    return staged.select(
        "series_id",
        "date",
        *[F.col(f"slope_{n}") for n in SLOPE_WINDOWS],
        *[F.lag(f"slope_{n}", 1).over(w).alias(f"slope_{n}_prev") for n in SLOPE_WINDOWS],
    )


def lag_columns() -> dict[str, Column]:
    w = _w()
    return {f"lag_{k}": F.lag("sales_qty", k).over(w) for k in LAGS}


def lag_features(clean: DataFrame) -> DataFrame:
    return clean.select("series_id", "date", *[c.alias(n) for n, c in lag_columns().items()])


def rolling_stat_columns() -> dict[str, Column]:
    """Mean, sum, sample std and max over the previous w days (partial frames).

    Sums and variances come from exact differences of running sums; the max of
    a full frame is the larger of two overlapping sparse-table blocks, and of a
    partial frame the running max before today."""
    w = _w()
    t = F.col("t")
    past_max = F.max("sales_qty").over(w.rowsBetween(Window.unboundedPreceding, -1))
    cols: dict[str, Column] = {}
    for n in ROLL_WINDOWS:
        cnt = F.least(t, F.lit(n))
        s = _window_diff("_cs", n, 1)
        q = _window_diff("_cq", n, 1)
        ssum = F.when(t > 0, _scaled(s))
        big_s = s.cast(_EXACT)
        var_num = cnt.cast(_EXACT) * q - big_s * big_s
        var = var_num.cast("double") / (cnt * (cnt - 1)).cast("double") / float(SCALE) / float(SCALE)
        k = n.bit_length() - 1
        block = F.greatest(F.lag(f"_m{k}", n).over(w), F.lag(f"_m{k}", 2**k).over(w))
        cols[f"roll_mean_{n}"] = ssum / cnt
        cols[f"roll_sum_{n}"] = ssum
        cols[f"roll_std_{n}"] = F.when(cnt >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))
        cols[f"roll_max_{n}"] = F.when(t >= n, block).otherwise(past_max)
    return cols


def rolling_stats(clean: DataFrame) -> DataFrame:
    staged = exact_running(with_index(clean))
    return staged.select("series_id", "date", *[c.alias(n) for n, c in rolling_stat_columns().items()])


def _events(settings: Settings) -> dict[str, Column]:
    y = F.col("sales_qty")
    return {"pos": y > 0, "ge50": y >= settings.big_day, "ge100": y >= settings.huge_day}


def _event_count(name: str, n: int) -> Column:
    return F.coalesce(_window_diff(f"_cc_{name}", n, 1), F.lit(0))


def event_count_columns(settings: Settings = DEFAULT) -> dict[str, Column]:
    cols: dict[str, Column] = {}
    for n in ROLL_WINDOWS:
        for name in _events(settings):
            cols[f"cnt_{name}_{n}"] = _event_count(name, n).cast("bigint")
    return cols


def rolling_event_counts(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    staged = exact_running(with_index(clean), settings)
    return staged.select("series_id", "date", *[c.alias(n) for n, c in event_count_columns(settings).items()])


def event_rate_columns(settings: Settings = DEFAULT) -> dict[str, Column]:
    """Event share of the previous w days, over min(t + 1, w) days (the missing day
    before the first row counts as a non-event)."""
    cols: dict[str, Column] = {}
    for n in RATE_WINDOWS:
        for name in _events(settings):
            cols[f"rate_{name}_{n}"] = _event_count(name, n) / F.least(F.col("t") + 1, F.lit(n))
    return cols


def rolling_event_rates(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    staged = exact_running(with_index(clean), settings)
    return staged.select("series_id", "date", *[c.alias(n) for n, c in event_rate_columns(settings).items()])


def recency_columns(settings: Settings = DEFAULT) -> dict[str, Column]:
    """Days since the latest strictly earlier event, and the last earlier sale."""
    past = _w().rowsBetween(Window.unboundedPreceding, -1)
    cols: dict[str, Column] = {}
    for name, cond in _events(settings).items():
        last = F.max(F.when(cond, F.col("date"))).over(past)
        cols[f"days_since_{name}"] = F.datediff(F.col("date"), last).cast("int")
    cols["last_positive_qty"] = F.last(F.when(F.col("sales_qty") > 0, F.col("sales_qty")), True).over(past)
    return cols


def days_since_event(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return clean.select("series_id", "date", *[c.alias(n) for n, c in recency_columns(settings).items()])


def feature_table(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """All features in one projection over the shared window: the model-ready table.

    It carries ``sales_qty`` (the label), the six covariates and every feature;
    slopes come both including today and ending yesterday.
    """
    staged = exact_running(with_index(clean), settings)
    w = _w()
    cols: dict[str, Column] = {}
    cols.update(calendar_columns())
    cols.update(trend_columns(settings))
    cols.update(slope_columns())
    cols.update(lag_columns())
    cols.update(rolling_stat_columns())
    cols.update(event_count_columns(settings))
    cols.update(event_rate_columns(settings))
    cols.update(recency_columns(settings))
    cols.pop("is_public_holiday")
    wide = staged.select(
        "series_id", "date", "sales_qty", "t", *COVARIATES, "is_public_holiday", *[c.alias(n) for n, c in cols.items()]
    )
    return wide.select(
        "*", *[F.lag(f"slope_{n}", 1).over(w).alias(f"slope_{n}_prev") for n in SLOPE_WINDOWS]
    )


# Columns never used as model inputs: the label, prices, transaction counts, peak
# columns, identifiers and the slopes that include the current day.
NON_FEATURES = (
    "series_id",
    "date",
    "sales_qty",
    "revenue",
    "list_price",
    "n_tx",
    "max_tx_qty",
    "routine_qty",
    "project_peak_qty",
    "is_project_peak",
    "peak_threshold",
    "slope_30",
    "slope_90",
)


def feature_columns(table: DataFrame) -> list[str]:
    """Numeric columns of the feature table that are model inputs."""
    numeric = {"int", "bigint", "double", "float", "smallint", "tinyint"}
    return [n for n, t in table.dtypes if t in numeric and n not in NON_FEATURES]
