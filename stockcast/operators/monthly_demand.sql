-- uses: clean_daily_series
-- Total demand per series and calendar month, labelled by the month's last day.
SELECT series_id, last_day(date) AS month_end, sum(sales_qty) AS total_qty, count(*)::BIGINT AS n_days
FROM clean_daily_series GROUP BY 1, 2
