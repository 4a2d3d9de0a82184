-- uses: clean_daily_series, fold_calendar, history_cuts, history_rows, horizon_rows
-- Flat means of the last 7, 14 and 30 history values.
WITH m AS (
  SELECT series_id, test_year, split, w, avg(sales_qty) FILTER (WHERE i >= n - w) AS v
  FROM history_rows, (VALUES (7), (14), (30)) t(w) GROUP BY 1, 2, 3, 4
)
SELECT z.series_id, 'MA_' || m.w AS model, z.test_year, z.split, z.date, z.y_true, coalesce(m.v, 0.0) AS y_pred
FROM horizon_rows z JOIN m ON m.series_id = z.series_id AND m.test_year = z.test_year AND m.split = z.split
