-- uses: clean_daily_series
-- Per series and calendar year: days, total, mean, median, max, zero share, large days.
SELECT series_id, year(date)::INT AS year, count(*)::BIGINT AS n_days, sum(sales_qty) AS total_qty,
       round(avg(sales_qty), 2) AS mean_qty, median(sales_qty)::DOUBLE AS median_qty, max(sales_qty) AS max_qty,
       round(100.0 * count(*) FILTER (WHERE sales_qty = 0) / count(*), 2) AS zero_pct,
       count(*) FILTER (WHERE sales_qty >= 50)::BIGINT AS days_ge_50,
       count(*) FILTER (WHERE sales_qty >= 100)::BIGINT AS days_ge_100
FROM clean_daily_series GROUP BY 1, 2
