"""Reusable column expressions: calendar flags, period labels, rounding, scores.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import PUBLIC_HOLIDAYS, SCORE_DEFAULTS, SCORE_WEIGHTS, Settings


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, decimals: int) -> Column:
    """Round half away from zero on the shortest decimal form of the double."""
    return F.round(col(c), decimals)


def public_holiday(date: str | Column) -> Column:
    """1 on the fixed public holidays, else 0."""
    d = col(date)
    code = F.month(d) * 100 + F.dayofmonth(d)
    return F.when(code.isin([m * 100 + day for m, day in PUBLIC_HOLIDAYS]), 1).otherwise(0).cast("int")


def week_end(date: str | Column) -> Column:
    """Sunday that ends the Monday-to-Sunday week holding ``date``."""
    d = col(date)
    return F.date_add(d, 6 - F.weekday(d))


def month_end(date: str | Column) -> Column:
    return F.last_day(col(date))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num / den)


def demand_class(adi: str | Column, cv2: str | Column) -> Column:
    """Syntetos-Boylan class from unrounded ADI and CV² (cut-offs 1.32 and 0.49)."""
    a, c = col(adi), col(cv2)
    return (
        F.when(a.isNull(), F.lit("n/a"))
        .when((a >= 1.32) & (c >= 0.49), "lumpy")
        .when(a >= 1.32, "intermittent")
        .when(c >= 0.49, "erratic")
        .otherwise("smooth")
    )


def focused_score(prefix: str = "") -> Column:
    """Composite stock-focused score; lower is better. Undefined terms take fixed
    penalties before weighting."""
    p = prefix
    ww = F.coalesce(F.col(p + "weekly_wape"), F.lit(SCORE_DEFAULTS["weekly_wape"]))
    bias = F.coalesce(F.abs(F.col(p + "bias_pct")) / 100.0, F.lit(SCORE_DEFAULTS["abs_bias"]))
    cap = F.coalesce(F.abs(1.0 - F.col(p + "top_n_capture")), F.lit(SCORE_DEFAULTS["capture_gap"]))
    u50 = F.coalesce(F.col(p + "under50_rate"), F.lit(SCORE_DEFAULTS["under"]))
    u100 = F.coalesce(F.col(p + "under100_rate"), F.lit(SCORE_DEFAULTS["under"]))
    w = SCORE_WEIGHTS
    return (
        w["weekly_wape"] * ww
        + w["abs_bias"] * bias
        + w["one_minus_f1"] * (1.0 - F.col(p + "f1"))
        + w["one_minus_recall"] * (1.0 - F.col(p + "recall"))
        + w["capture_gap"] * cap
        + w["under50"] * u50
        + w["under100"] * u100
    )


def health_flag(ratio: str | Column, settings: Settings) -> Column:
    """'OK' when pred/true lies in the healthy band, 'UNKNOWN' when undefined."""
    r = col(ratio)
    return (
        F.when(r.isNull(), F.lit("UNKNOWN"))
        .when((r >= settings.health_lo) & (r <= settings.health_hi), F.lit("OK"))
        .otherwise(F.format_string("WARN: pred/true=%.2f", r))
    )


def bin_of(value: F.Column, lo: F.Column, width: F.Column, bins: F.Column) -> F.Column:
    """The bin b, from 1, with ``lo + (b - 1) * width <= value < lo + b * width``; the last
    bin takes its upper edge too. Comparing with the edges mends the division's rounding."""
    guess = F.floor((value - lo) / width) + 1
    mended = F.when(value < lo + (guess - 1) * width, guess - 1).when(value >= lo + guess * width, guess + 1).otherwise(guess)
    return F.greatest(F.lit(1), F.least(mended, bins)).cast("int")
