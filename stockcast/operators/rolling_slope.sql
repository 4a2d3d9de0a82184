-- uses: clean_daily_series
-- Least-squares slope of demand on the day index over 30 and 90 days, ending today and yesterday.
WITH s AS (
  SELECT series_id, date, t,
         CASE WHEN t + 1 >= 30 THEN regr_slope(sales_qty, t) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS slope_30,
         CASE WHEN t + 1 >= 90 THEN regr_slope(sales_qty, t) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) END AS slope_90
  FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date) - 1 AS t FROM clean_daily_series)
)
SELECT series_id, date, slope_30, slope_90,
       lag(slope_30) OVER (PARTITION BY series_id ORDER BY date) AS slope_30_prev,
       lag(slope_90) OVER (PARTITION BY series_id ORDER BY date) AS slope_90_prev
FROM s
