-- uses: clean_daily_series, lines_daily_demand, latest_forecast_submissions
-- Outside forecasts in force with a number, joined to the clean demand of both feeds.
SELECT s.series_id, s.source, s.target_date AS date, c.sales_qty AS y_true, s.y_pred
FROM latest_forecast_submissions s
JOIN (SELECT series_id, date, sales_qty FROM clean_daily_series UNION ALL SELECT series_id, date, sales_qty FROM lines_daily_demand) c
  ON c.series_id = s.series_id AND c.date = s.target_date
WHERE s.y_pred IS NOT NULL
