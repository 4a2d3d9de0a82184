-- uses: clean_daily_series
-- Demand lagged by 1 to 365 days.
SELECT series_id, date,
       lag(sales_qty, 1) OVER (PARTITION BY series_id ORDER BY date) AS lag_1,
       lag(sales_qty, 2) OVER (PARTITION BY series_id ORDER BY date) AS lag_2,
       lag(sales_qty, 3) OVER (PARTITION BY series_id ORDER BY date) AS lag_3,
       lag(sales_qty, 5) OVER (PARTITION BY series_id ORDER BY date) AS lag_5,
       lag(sales_qty, 7) OVER (PARTITION BY series_id ORDER BY date) AS lag_7,
       lag(sales_qty, 10) OVER (PARTITION BY series_id ORDER BY date) AS lag_10,
       lag(sales_qty, 14) OVER (PARTITION BY series_id ORDER BY date) AS lag_14,
       lag(sales_qty, 21) OVER (PARTITION BY series_id ORDER BY date) AS lag_21,
       lag(sales_qty, 30) OVER (PARTITION BY series_id ORDER BY date) AS lag_30,
       lag(sales_qty, 45) OVER (PARTITION BY series_id ORDER BY date) AS lag_45,
       lag(sales_qty, 56) OVER (PARTITION BY series_id ORDER BY date) AS lag_56,
       lag(sales_qty, 60) OVER (PARTITION BY series_id ORDER BY date) AS lag_60,
       lag(sales_qty, 90) OVER (PARTITION BY series_id ORDER BY date) AS lag_90,
       lag(sales_qty, 120) OVER (PARTITION BY series_id ORDER BY date) AS lag_120,
       lag(sales_qty, 180) OVER (PARTITION BY series_id ORDER BY date) AS lag_180,
       lag(sales_qty, 270) OVER (PARTITION BY series_id ORDER BY date) AS lag_270,
       lag(sales_qty, 365) OVER (PARTITION BY series_id ORDER BY date) AS lag_365
FROM clean_daily_series
