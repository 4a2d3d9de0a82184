"""Walk-forward folds and the training sets derived from them.

Folds come from each series' first and last clean day only: the clean series is
gap-free, so span bounds and day counts follow by date arithmetic and no daily
rows are scanned. Training sets are a filter of the clean rows joined to the
fold table on ``series_id`` (the fold table has a few rows per series).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, HISTORY_MODES, Settings

FOLD_COLUMNS = (
    "series_id",
    "test_year",
    "train_start",
    "train_end",
    "val_start",
    "val_end",
    "test_start",
    "test_end",
    "n_train",
    "n_val",
    "n_test",
)


#: Forecast days and the training set that their model is fitted on.
FITTED_ON = {"val": "train", "test": "refit"}


def fold_calendar(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Train, validation and test spans per series and test year; folds with a
    span under ``min_span_days`` days are dropped."""
    span = clean.groupBy("series_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    years = span.select(
        "*", F.explode(F.array(*[F.lit(y) for y in settings.test_years])).alias("test_year")
    )
    test_start_n = F.make_date(F.col("test_year"), F.lit(1), F.lit(1))
    test_end_n = F.least(F.make_date(F.col("test_year"), F.lit(12), F.lit(31)), F.col("last"))
    val_start_n = F.date_sub(test_start_n, 365)
    val_end_n = F.date_sub(test_start_n, 1)
    train_end_n = F.date_sub(val_start_n, 1)
    first, last = F.col("first"), F.col("last")

    def bounds(start, end):
        s = F.greatest(start, first)
        e = F.least(end, last)
        n = F.greatest(F.datediff(e, s) + 1, F.lit(0)).cast("bigint")
        return s, e, n

    trs, tre, trn = bounds(first, train_end_n)
    vs, ve, vn = bounds(val_start_n, val_end_n)
    ts, te, tn = bounds(test_start_n, test_end_n)
    folds = years.select(
        "series_id",
        F.col("test_year").cast("int"),
        trs.alias("train_start"),
        tre.alias("train_end"),
        vs.alias("val_start"),
        ve.alias("val_end"),
        ts.alias("test_start"),
        te.alias("test_end"),
        trn.alias("n_train"),
        vn.alias("n_val"),
        tn.alias("n_test"),
    )
    m = settings.min_span_days
    return folds.where((F.col("n_train") >= m) & (F.col("n_val") >= m) & (F.col("n_test") >= m))


def fold_status(clean: DataFrame, folds: DataFrame) -> DataFrame:
    """Series that have clean days but no kept fold, as status rows."""
    series = clean.select("series_id").distinct()
    return series.join(folds.select("series_id").distinct(), "series_id", "left_anti").select(
        "series_id", F.lit("no_fold").alias("status"), F.lit("no test year has 30 days in each span").alias("detail")
    )


def training_sets(clean: DataFrame, folds: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Training rows and weights per series, fold and history mode, plus the refit
    set (train rows with their weights and validation days with weight 1)."""
    rows = clean.select("series_id", "date", "sales_qty").join(
        folds.select("series_id", "test_year", "train_start", "train_end", "val_start", "val_end"), "series_id"
    )
    modes = F.explode(F.array(*[F.lit(m) for m in HISTORY_MODES])).alias("history_mode")
    train = rows.where(F.col("date") <= F.col("train_end")).select("*", modes)
    recent_cut = F.date_sub(F.col("train_end"), settings.recent_days)
    train = train.where((F.col("history_mode") != "recent_only") | (F.col("date") > recent_cut))
    age = F.datediff(F.col("train_end"), F.col("date"))
    train = train.withColumn(
        "weight",
        F.when(F.col("history_mode") == "recency_weighted", F.pow(F.lit(0.5), age / settings.recency_half_life_days))
        .otherwise(F.lit(1.0)),
    )
    counts = train.groupBy("series_id", "test_year", "history_mode").agg(F.count(F.lit(1)).alias("n_rows"))
    train = train.join(
        counts.where(F.col("n_rows") >= settings.min_history_rows).drop("n_rows"),
        ["series_id", "test_year", "history_mode"],
        "left_semi",
    )
    keyed = ["series_id", "test_year", "history_mode", "date", "sales_qty", "weight"]
    val = rows.where((F.col("date") >= F.col("val_start")) & (F.col("date") <= F.col("val_end")))
    val_modes = val.join(train.select("series_id", "test_year", "history_mode").distinct(), ["series_id", "test_year"])
    refit = train.select(*keyed).unionByName(val_modes.select(*keyed[:-1], F.lit(1.0).alias("weight")))
    out = train.select(*keyed).withColumn("set", F.lit("train")).unionByName(refit.withColumn("set", F.lit("refit")))
    return out.select("series_id", "test_year", "history_mode", "set", "date", "sales_qty", "weight")


def fit_weight(year: int, mode: str, chosen: str) -> str:
    """The column with a row's weight in one fit."""
    return f"{chosen}_{mode}_{year}"


def mark_fits(
    inputs: DataFrame, clean: DataFrame, folds: DataFrame, settings: Settings = DEFAULT, modes: tuple[str, ...] = HISTORY_MODES
) -> DataFrame:
    """``inputs``, a row per series and day, with the weight of the row in each fit (null where it
    takes no part) and ``splits``, its part in each test year."""
    own = lambda *key: F.max(F.when(F.struct("test_year", "history_mode", "set") == F.struct(*map(F.lit, key)), F.col("weight")))
    fits = [(year, mode, chosen) for year in settings.test_years for mode in modes for chosen in FITTED_ON.values()]
    sets = training_sets(clean, folds, settings).groupBy("series_id", "date").agg(*[own(*fit).alias(fit_weight(*fit)) for fit in fits])
    inside = lambda split: F.col("date").between(F.col(f"{split}_start"), F.col(f"{split}_end"))
    splits = clean.select("series_id", "date").join(folds, "series_id").where(inside("val") | inside("test"))
    splits = splits.groupBy("series_id", "date").agg(F.map_from_entries(F.collect_list(F.struct("test_year", F.when(inside("val"), "val").otherwise("test")))).alias("splits"))
    days = ["series_id", "date"]
    return inputs.join(sets, days, "left").join(splits, days, "left")
