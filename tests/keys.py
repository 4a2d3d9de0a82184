"""Key columns of each job's result, for order-free comparison."""

KEYS = {
    "clean_daily_series": ["series_id", "date"],
    "cleaning_audit": ["series_id"],
    "demand_completeness": ["feed", "age"],
    "lines_daily_demand": ["series_id", "date"],
    "latest_forecast_submissions": ["series_id", "source", "target_date"],
    "series_profile": ["series_id"],
    "yearly_profile": ["series_id", "year"],
    "monthly_demand": ["series_id", "month_end"],
    "demand_size_bands": ["series_id", "year", "band"],
    "demand_histogram": ["series_id", "bin"],
    "yearly_box_stats": ["series_id", "year"],
    "peak_split": ["series_id", "date"],
    "peak_days": ["series_id", "date"],
    "peak_summary": ["series_id"],
    "demand_class_mix": ["site", "product_group", "demand_class"],
    "calendar_features": ["series_id", "date"],
    "trend_features": ["series_id", "date"],
    "rolling_slope": ["series_id", "date"],
    "lag_features": ["series_id", "date"],
    "rolling_stats": ["series_id", "date"],
    "rolling_event_counts": ["series_id", "date"],
    "rolling_event_rates": ["series_id", "date"],
    "days_since_event": ["series_id", "date"],
    "fold_calendar": ["series_id", "test_year"],
    "forecast_naive": ["series_id", "model", "test_year", "split", "date"],
    "forecast_seasonal_naive": ["series_id", "model", "test_year", "split", "date"],
    "forecast_moving_average": ["series_id", "model", "test_year", "split", "date"],
    "training_sets": ["series_id", "test_year", "history_mode", "set", "date"],
    "sequence_windows": ["series_id", "test_year", "date"],
    "forecast_metrics": ["series_id", "source", "year"],
    "focused_score_health": ["series_id", "source", "year"],
    "choose_cut": ["series_id", "source"],
    "calibration_factor": ["series_id", "source"],
    "calibrate_submissions": ["series_id", "source", "split", "date"],
}
