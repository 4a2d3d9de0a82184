-- uses: clean_daily_series, peak_split
-- The project-peak days of each series with quantity and threshold.
SELECT series_id, date, sales_qty, peak_threshold FROM peak_split WHERE is_project_peak = 1
