"""How much of a sales day's demand is known some days later.

Rows arrive late and are restated. Each row is in force from the day it is loaded until a newer
version of it is, so what was known at any age is a sum over the rows in force then, and all
ages come out of one aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import task_count

#: Days after a sale that are looked at.
AGES = 60


def _ages_in_force(versions: DataFrame, version_of: list[str], order: str) -> DataFrame:
    """``versions`` with the ages ``since`` and ``until`` (null: for good) between which a row is
    the newest one loaded of those that share ``version_of``. Replayed rows count once."""
    once = versions.dropDuplicates([*version_of, order])
    newer = Window.partitionBy(*version_of).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    age = lambda day: F.datediff(day, "date")
    return once.select("*", age(F.col("loaded_on")).alias("since"), age(F.min("loaded_on").over(newer)).alias("until"))


def _rows_in_force(versions: DataFrame, version_of: list[str], order: str) -> DataFrame:
    """:func:`_ages_in_force`, lying together by series and day in tasks sized by rows. A day's
    demand at all ages takes much memory, though it compresses to few bytes."""
    tasks, day = task_count(versions), ["series_id", "date"]
    rows = _ages_in_force(versions.repartition(tasks, *version_of), version_of, order)
    return rows if version_of == day else rows.repartition(tasks, *day)


def _completeness(rows: DataFrame, feed: str) -> DataFrame:
    """A row per age, over the days that are old enough at the latest load."""
    last_load = F.lit(rows.agg(F.max("loaded_on")).first()[0]).cast("date")
    quantity = F.coalesce("sales_qty", F.lit(0.0))
    in_force = lambda age: (F.col("since") <= age) & (F.col("until").isNull() | (F.col("until") > age))
    total = lambda inside: F.greatest(F.coalesce(F.sum(F.when(inside, quantity)), F.lit(0.0)), F.lit(0.0))
    days = rows.where(F.datediff(last_load, "date") >= AGES).groupBy("series_id", "date").agg(
        total(F.col("until").isNull()).alias("final"), F.array(*[total(in_force(age)) for age in range(AGES + 1)]).alias("known")
    )
    gap: Column = F.abs(F.col("qty") - F.col("final"))
    return days.select("final", F.posexplode("known").alias("age", "qty")).groupBy(F.lit(feed).alias("feed"), "age").agg(
        F.count("*").alias("n_days"),
        F.count_if(gap < 1e-6).alias("n_complete"),
        F.sum("qty").alias("known_qty"),
        F.sum("final").alias("final_qty"),
        F.when(F.sum("final") != 0, 100.0 * F.sum(gap) / F.sum("final")).alias("error_pct"),
    )


def demand_completeness(daily: DataFrame, lines: DataFrame) -> DataFrame:
    """Per feed and age in days, how many sales days have their final demand by then, and how far
    known demand is from it. Days whose last ages are still to come are left out."""
    loaded = F.to_date("loaded_at").alias("loaded_on")
    of_days = daily.select("series_id", "date", "sales_qty", "seq", loaded)
    of_lines = lines.select("line_id", "series_id", F.to_date("sold_at").alias("date"), "sales_qty", "loaded_at", loaded)
    feeds = {"daily": (of_days, ["series_id", "date"], "seq"), "lines": (of_lines, ["line_id"], "loaded_at")}
    parts = [_completeness(_rows_in_force(*versions), feed) for feed, versions in feeds.items()]
    return reduce(DataFrame.unionByName, parts)
