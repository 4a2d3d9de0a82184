-- uses: clean_daily_series, fold_calendar, history_cuts, history_rows, horizon_rows
-- Weekly seasonal naive: step h takes history value n - 7 + (h mod 7), or the last one when that is negative.
WITH n AS (SELECT series_id, test_year, split, max(n) AS n FROM history_rows GROUP BY 1, 2, 3)
SELECT z.series_id, 'Seasonal_Naive' AS model, z.test_year, z.split, z.date, z.y_true, coalesce(h.sales_qty, 0.0) AS y_pred
FROM horizon_rows z
LEFT JOIN n ON n.series_id = z.series_id AND n.test_year = z.test_year AND n.split = z.split
LEFT JOIN history_rows h ON h.series_id = z.series_id AND h.test_year = z.test_year AND h.split = z.split
  AND h.i = CASE WHEN n.n - 7 + z.h % 7 >= 0 THEN n.n - 7 + z.h % 7 ELSE n.n - 1 END
