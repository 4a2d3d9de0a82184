-- uses: clean_daily_series, fold_calendar, history_cuts, history_rows, horizon_rows
-- The last history value repeated over each validation and test horizon.
SELECT z.series_id, 'Naive' AS model, z.test_year, z.split, z.date, z.y_true, coalesce(h.sales_qty, 0.0) AS y_pred
FROM horizon_rows z
LEFT JOIN history_rows h ON h.series_id = z.series_id AND h.test_year = z.test_year AND h.split = z.split AND h.i = h.n - 1
