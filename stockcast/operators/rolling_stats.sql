-- uses: clean_daily_series
-- Mean, sum, sample std and max of demand over the previous 7 to 365 days.
SELECT series_id, date,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_sum_7,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_std_7,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_max_7,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS roll_mean_14,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS roll_sum_14,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS roll_std_14,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS roll_max_14,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS roll_mean_21,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS roll_sum_21,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS roll_std_21,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING) AS roll_max_21,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS roll_mean_30,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS roll_sum_30,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS roll_std_30,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS roll_max_30,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING) AS roll_mean_45,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING) AS roll_sum_45,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING) AS roll_std_45,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING) AS roll_max_45,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS roll_mean_60,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS roll_sum_60,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS roll_std_60,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS roll_max_60,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS roll_mean_90,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS roll_sum_90,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS roll_std_90,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS roll_max_90,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS roll_mean_120,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS roll_sum_120,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS roll_std_120,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING) AS roll_max_120,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING) AS roll_mean_180,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING) AS roll_sum_180,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING) AS roll_std_180,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING) AS roll_max_180,
       avg(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING) AS roll_mean_365,
       sum(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING) AS roll_sum_365,
       stddev_samp(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING) AS roll_std_365,
       max(sales_qty) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING) AS roll_max_365
FROM clean_daily_series
