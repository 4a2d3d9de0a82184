-- uses: clean_daily_series, fold_calendar, history_cuts
-- Horizon days of every cut with their 0-based step.
SELECT c.series_id, c.test_year, c.split, d.date, d.sales_qty AS y_true, date_diff('day', c.hz_start, d.date) AS h
FROM history_cuts c JOIN clean_daily_series d ON d.series_id = c.series_id AND d.date BETWEEN c.hz_start AND c.hz_end
