-- uses: clean_daily_series
-- Days and volume per series, year and demand-size band.
SELECT series_id, year(date)::INT AS year,
       CASE WHEN sales_qty < 50 THEN 'lt50' WHEN sales_qty < 100 THEN '50to100' ELSE 'ge100' END AS band,
       count(*)::BIGINT AS n_days, sum(sales_qty) AS total_qty
FROM clean_daily_series GROUP BY 1, 2, 3
