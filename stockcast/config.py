"""Constants of the forecasting and stock-planning jobs, gathered in one place.

Every value is a default; jobs take a :class:`Settings` so that a caller can
change the cutoff, the test years or a grid without touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The six optional covariates of a daily series, in their documented order.
COVARIATES = (
    "is_religious_holiday",
    "pre_holiday_3d",
    "post_holiday_3d",
    "production_plan",
    "stock_proxy",
    "is_covid_period",
)
INT_COVARIATES = ("is_religious_holiday", "pre_holiday_3d", "post_holiday_3d", "is_covid_period")

# Fixed public holidays as (month, day): 1 Jan, 23 Apr, 1 May, 19 May, 15 Jul, 30 Aug, 29 Oct.
PUBLIC_HOLIDAYS = ((1, 1), (4, 23), (5, 1), (5, 19), (7, 15), (8, 30), (10, 29))

# Columns of a clean daily series, in output order.
CLEAN_COLUMNS = (
    "series_id",
    "date",
    "sales_qty",
    "is_religious_holiday",
    "pre_holiday_3d",
    "post_holiday_3d",
    "production_plan",
    "stock_proxy",
    "is_covid_period",
    "is_public_holiday",
)

# Lag offsets in days and rolling window lengths of the feature table.
LAGS = (1, 2, 3, 5, 7, 10, 14, 21, 30, 45, 56, 60, 90, 120, 180, 270, 365)
ROLL_WINDOWS = (7, 14, 21, 30, 45, 60, 90, 120, 180, 365)
RATE_WINDOWS = (30, 60, 90, 180, 365)
SLOPE_WINDOWS = (30, 90)

# Smoothing grids, in search order.
SES_ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7)
INTERMITTENT_GRID = (0.05, 0.1, 0.2, 0.3)

# The eight statistical forecasters and their groups, in reporting order.
STATISTICAL_MODELS = (
    "Naive",
    "Seasonal_Naive",
    "MA_7",
    "MA_14",
    "MA_30",
    "SES",
    "TSB",
    "Croston_SBA",
)
MODEL_GROUPS = {
    "Naive": "benchmark",
    "Seasonal_Naive": "benchmark",
    "MA_7": "benchmark",
    "MA_14": "benchmark",
    "MA_30": "benchmark",
    "SES": "benchmark",
    "TSB": "intermittent",
    "Croston_SBA": "intermittent",
    "TweedieRegression": "ml",
    "RandomForest": "ml",
    "TweedieBoost": "ml",
    "QuantileBlend": "ml",
    "Hurdle": "ml",
    "ThreeStage": "ml",
    "ForestHurdle": "ml",
    "TweedieDepthwise": "ml",
    "HurdleDepthwise": "ml",
    "LSTM": "sequence",
    "Stack": "ensemble",
}

HISTORY_MODES = ("full", "recent_only", "recency_weighted")

# Stock policies in their fixed order, with the buffer each adds to the forecast.
POLICIES = (
    ("forecast", None),
    ("forecast+p50", "p50"),
    ("forecast+p75", "p75"),
    ("forecast+p90", "p90"),
    ("forecast+std1", "std1"),
    ("forecast+std128", "std128"),
    ("forecast+std165", "std165"),
)

# Weights of the focused score and the values that stand in for undefined terms.
SCORE_WEIGHTS = {
    "weekly_wape": 0.35,
    "abs_bias": 0.20,
    "one_minus_f1": 0.15,
    "one_minus_recall": 0.10,
    "capture_gap": 0.10,
    "under50": 0.05,
    "under100": 0.05,
}
SCORE_DEFAULTS = {"weekly_wape": 2.0, "abs_bias": 1.0, "capture_gap": 1.0, "under": 0.5}

METRIC_COLUMNS = (
    "wape",
    "weekly_wape",
    "monthly_wape",
    "mae",
    "rmse",
    "bias_pct",
    "pred_true_ratio",
    "precision",
    "recall",
    "f1",
    "top_n_capture",
    "under50_rate",
    "under100_rate",
    "peak_mae_50",
    "peak_mae_100",
)


@dataclass(frozen=True)
class Settings:
    """Parameters of one run. The defaults reproduce the documented behaviour."""

    cutoff: dt.date = dt.date(2025, 12, 2)
    test_years: tuple[int, ...] = (2023, 2024, 2025)
    regime_date: dt.date = dt.date(2023, 1, 1)
    min_span_days: int = 30
    min_history_rows: int = 60
    recent_days: int = 730
    recency_half_life_days: float = 365.0
    peak_quantile: float = 0.95
    big_day: float = 50.0
    huge_day: float = 100.0
    top_n: int = 30
    occurrence_threshold: float = 0.5
    score_decimals: int = 9
    cut_percentiles: tuple[float, ...] = (0.05, 0.10, 0.15, 0.20, 0.30)
    calib_lo: float = 0.75
    calib_hi: float = 1.35
    calib_deadzone: float = 0.12
    calib_shrink: float = 0.5
    calib_apply_shrink: float = 0.35
    calib_extreme_lo: float = 0.60
    calib_extreme_hi: float = 1.60
    health_lo: float = 0.5
    health_hi: float = 1.5
    season: int = 7
    ma_windows: tuple[int, ...] = (7, 14, 30)
    ses_alphas: tuple[float, ...] = field(default=SES_ALPHAS)
    intermittent_grid: tuple[float, ...] = field(default=INTERMITTENT_GRID)
    histogram_bins: int = 40
    leaderboard_size: int = 15


DEFAULT = Settings()
