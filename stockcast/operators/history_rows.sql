-- uses: clean_daily_series, fold_calendar, history_cuts
-- History rows of every cut with their 0-based position and the history length.
SELECT c.series_id, c.test_year, c.split, d.date, d.sales_qty,
       row_number() OVER (PARTITION BY c.series_id, c.test_year, c.split ORDER BY d.date) - 1 AS i,
       count(*) OVER (PARTITION BY c.series_id, c.test_year, c.split) AS n
FROM history_cuts c JOIN clean_daily_series d ON d.series_id = c.series_id AND d.date <= c.hist_end
