-- uses: clean_daily_series, lines_daily_demand, latest_forecast_submissions, scored_submissions, forecast_metrics
-- Composite stock-focused score and health flag of each outside forecast per series, source and year.
SELECT series_id, source, year,
       0.35 * coalesce(weekly_wape, 2.0) + 0.20 * coalesce(abs(bias_pct) / 100.0, 1.0) + 0.15 * (1 - f1) + 0.10 * (1 - recall)
         + 0.10 * coalesce(abs(1 - top_n_capture), 1.0) + 0.05 * coalesce(under50_rate, 0.5) + 0.05 * coalesce(under100_rate, 0.5) AS focused_score,
       CASE WHEN pred_true_ratio IS NULL THEN 'UNKNOWN'
            WHEN pred_true_ratio >= 0.5 AND pred_true_ratio <= 1.5 THEN 'OK'
            ELSE 'WARN: pred/true=' || printf('%.2f', pred_true_ratio) END AS health
FROM forecast_metrics
