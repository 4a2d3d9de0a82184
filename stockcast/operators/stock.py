"""Safety-stock policies scored on forecast rows.

No stock carries over between periods, so every policy is column arithmetic over
the predictions followed by one grouped aggregation; the seven policies are a
fixed, tiny list joined by explode, never a simulation loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, POLICIES, Settings
from ..functions.columns import round_half_up, week_end
from ..session import task_count

BUFFERS = ("p50", "p75", "p90", "std1", "std128", "std165")


def weekly_resample(rows: DataFrame, keys: list[str], values: list[str], flags: list[str] = ()) -> DataFrame:
    """Sums of ``values`` (and max of ``flags``) per Monday-to-Sunday week labelled
    by its Sunday. Every week between the first and last row's weeks is present
    (empty weeks give 0); the last week is dropped unless the data reaches its
    Sunday; a partial first week is kept."""
    wk = rows.withColumn("week_end", week_end("date"))
    sums = wk.groupBy(*keys, "week_end").agg(
        *[F.sum(v).alias(v) for v in values], *[F.max(f).alias(f) for f in flags]
    )
    span = wk.groupBy(*keys).agg(
        F.min("week_end").alias("_w0"), F.max("week_end").alias("_w1"), F.max("date").alias("_last")
    )
    spine = span.select(
        *keys, "_last", F.explode(F.sequence("_w0", "_w1", F.expr("INTERVAL 7 DAYS"))).alias("week_end")
    ).where(F.col("week_end") <= F.col("_last"))
    out = spine.join(sums, [*keys, "week_end"], "left")
    return out.select(
        *keys,
        "week_end",
        *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in values],
        *[F.coalesce(F.col(f), F.lit(0)).cast("int").alias(f) for f in flags],
    )


def residual_buffers(val_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Six buffers from validation residuals r = y - p: percentiles 50/75/90 of the
    positive residuals and 1, 1.28, 1.65 population std of all; all 0 when no
    residual is positive."""
    r = F.col("y_true") - F.col("y_pred")
    agg = val_rows.groupBy(*keys).agg(
        F.percentile(F.when(r > 0, r), F.array(F.lit(0.5), F.lit(0.75), F.lit(0.9))).alias("q"),
        F.stddev_pop(r).alias("sd"),
        F.count_if(r > 0).alias("n_pos"),
    )
    has = F.col("n_pos") > 0
    zero = F.lit(0.0)
    return agg.select(
        *keys,
        F.when(has, F.col("q")[0]).otherwise(zero).alias("p50"),
        F.when(has, F.col("q")[1]).otherwise(zero).alias("p75"),
        F.when(has, F.col("q")[2]).otherwise(zero).alias("p90"),
        F.when(has, F.col("sd")).otherwise(zero).alias("std1"),
        F.when(has, 1.28 * F.col("sd")).otherwise(zero).alias("std128"),
        F.when(has, 1.65 * F.col("sd")).otherwise(zero).alias("std165"),
    )


def policy_rows() -> F.Column:
    """The policies in their fixed order as an array of (position, name, buffer)
    structs over the buffer columns of the current row; exploding it adds the
    seven policies to each period without a join."""
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("policy_pos"),
                F.lit(name).alias("policy"),
                (F.col(buf) if buf else F.lit(0.0)).alias("buffer"),
            )
            for i, (name, buf) in enumerate(POLICIES)
        ]
    )


def policy_buffer(policy: F.Column) -> F.Column:
    """The buffer of the named policy, from the buffer columns of the current row."""
    mapping = F.create_map(
        *[x for name, buf in POLICIES for x in (F.lit(name), F.col(buf) if buf else F.lit(0.0))]
    )
    return mapping[policy]


def policy_kpis(test_rows: DataFrame, buffers: DataFrame, keys: list[str], settings: Settings = DEFAULT) -> DataFrame:
    """KPIs of the seven policies, daily and weekly, per group. The buffer is added
    once per period. ``test_rows`` holds ``keys, date, y_true, y_pred``."""
    daily = test_rows.select(*keys, "date", "y_true", "y_pred").withColumn("granularity", F.lit("daily"))
    weekly = weekly_resample(test_rows, keys, ["y_true", "y_pred"]).select(
        *keys, F.col("week_end").alias("date"), "y_true", "y_pred"
    ).withColumn("granularity", F.lit("weekly"))
    periods = daily.unionByName(weekly).join(buffers, keys)
    plans = periods.select("*", F.explode(policy_rows()).alias("pol")).select(
        *keys, "granularity", "y_true", "y_pred", "pol.policy_pos", "pol.policy",
        F.greatest(F.col("y_pred") + F.col("pol.buffer"), F.lit(0.0)).alias("plan"),
    )
    y, plan = F.col("y_true"), F.col("plan")
    shortage = F.greatest(y - plan, F.lit(0.0))
    excess = F.greatest(plan - y, F.lit(0.0))
    agg = plans.groupBy(*keys, "granularity", "policy_pos", "policy").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(shortage > 0).alias("stockouts"),
        F.sum(shortage).alias("sh"),
        F.sum(excess).alias("ex"),
        F.sum(plan).alias("sp"),
        F.sum(y).alias("sy"),
        F.sum("y_pred").alias("sf"),
        F.avg(plan).alias("avg_plan"),
        F.max(plan).alias("max_plan"),
    )
    out = agg.select(
        *keys,
        "granularity",
        "policy_pos",
        "policy",
        round_half_up(100.0 * (1.0 - F.col("stockouts") / F.col("n")), 2).alias("service_level_pct"),
        F.col("stockouts").cast("bigint").alias("stockout_count"),
        round_half_up("sh", 1).alias("total_shortage"),
        round_half_up("ex", 1).alias("total_excess"),
        round_half_up(F.when(F.col("sy") != 0, F.col("sp") / F.col("sy")), 3).alias("stock_to_demand_ratio"),
        round_half_up("avg_plan", 2).alias("avg_stock"),
        round_half_up("max_plan", 2).alias("max_stock"),
        F.col("sy").alias("total_demand"),
        round_half_up("sf", 1).alias("total_forecast"),
        round_half_up("sp", 1).alias("total_stock_plan"),
    )
    ratio = F.coalesce(F.col("stock_to_demand_ratio"), F.lit(2.0))
    balance = (
        F.col("service_level_pct") / 100.0
        - 0.5 * F.col("total_shortage") / F.greatest(F.col("total_demand"), F.lit(1.0))
        - 0.5 * F.greatest(F.lit(0.0), ratio - 1.15)
    )
    return out.withColumn("balance_score", balance)


POLICY_KPI_COLUMNS = (
    "granularity",
    "policy",
    "service_level_pct",
    "stockout_count",
    "total_shortage",
    "total_excess",
    "stock_to_demand_ratio",
    "avg_stock",
    "max_stock",
    "total_demand",
    "total_forecast",
    "total_stock_plan",
    "balance_score",
)


def best_policy(kpis: DataFrame, keys: list[str], settings: Settings = DEFAULT) -> DataFrame:
    """The weekly policy with the highest balance score; earlier policy on ties."""
    weekly = kpis.where(F.col("granularity") == "weekly")
    best = weekly.groupBy(*keys).agg(
        F.min(
            F.struct(
                (-F.round("balance_score", settings.score_decimals)).alias("s"),
                F.col("policy_pos"),
                F.col("policy"),
                F.col("balance_score"),
                F.col("service_level_pct"),
                F.col("stock_to_demand_ratio"),
            )
        ).alias("b")
    )
    return best.select(
        *keys,
        F.col("b.policy").alias("policy"),
        F.col("b.balance_score").alias("balance_score"),
        F.col("b.service_level_pct").alias("service_level_pct"),
        F.col("b.stock_to_demand_ratio").alias("stock_to_demand_ratio"),
    )


def stock_plan_daily(test_rows: DataFrame, buffers: DataFrame, chosen: DataFrame, keys: list[str]) -> DataFrame:
    """The chosen policy's plan for each day. Flat forecasts are small on disk, so Spark would
    take the days for the smaller side and hand all of them to every task; they are dealt out by
    their number instead."""
    tasks = task_count(test_rows)
    sel = chosen.select(*keys, "policy").join(buffers, keys)
    sel = sel.select(*keys, "policy", policy_buffer(F.col("policy")).alias("buffer")).repartition(tasks, *keys)
    days = test_rows.select(*keys, "date", "y_true", "y_pred").repartition(tasks, *keys)
    rows = days.hint("merge").join(sel, keys)
    plan = F.greatest(F.col("y_pred") + F.col("buffer"), F.lit(0.0))
    rows = rows.withColumn("stock_plan", plan)
    short = F.greatest(F.col("y_true") - F.col("stock_plan"), F.lit(0.0))
    return rows.select(
        *keys,
        "date",
        "policy",
        "y_true",
        "y_pred",
        "stock_plan",
        short.alias("shortage"),
        F.greatest(F.col("stock_plan") - F.col("y_true"), F.lit(0.0)).alias("excess"),
        F.when(short > 0, 1).otherwise(0).cast("int").alias("stockout"),
    )


def stock_plan_weekly(daily_plan: DataFrame, keys: list[str]) -> DataFrame:
    return weekly_resample(
        daily_plan, keys, ["y_true", "y_pred", "stock_plan", "shortage", "excess"], ["stockout"]
    )


def policy_leaderboards(kpis: DataFrame, keys: list[str]) -> DataFrame:
    """Weekly policies ordered on three boards, with reading bands."""
    weekly = kpis.where(F.col("granularity") == "weekly")
    svc = F.col("service_level_pct")
    ratio = F.col("stock_to_demand_ratio")
    boards = {
        "service": (svc, F.desc_nulls_last("value"), F.when(svc >= 90, "ge90").when(svc >= 75, "75to90").otherwise("lt75")),
        "stockouts": (F.col("stockout_count").cast("double"), F.asc_nulls_last("value"), F.lit(None).cast("string")),
        "ratio": (ratio, F.asc_nulls_last("value"), F.when((ratio >= 1.0) & (ratio <= 1.3), "target").otherwise("off")),
    }
    parts = []
    for name, (value, order, band) in boards.items():
        b = weekly.select(
            *keys, F.lit(name).alias("board"), "policy_pos", "policy", value.alias("value"), band.alias("band"),
            "total_shortage", "total_excess",
        )
        w = Window.partitionBy(*keys, "board").orderBy(order, F.col("policy_pos"))
        parts.append(b.withColumn("position", F.row_number().over(w)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*keys, "board", F.col("position").cast("int"), "policy", "value", "band", "total_shortage", "total_excess")
