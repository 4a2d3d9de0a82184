-- uses: clean_daily_series
-- Event rates over the previous 30 to 365 days, dividing by min(t + 1, w).
SELECT series_id, date,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 30) AS rate_pos_30,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 30) AS rate_ge50_30,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 30) AS rate_ge100_30,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 60) AS rate_pos_60,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 60) AS rate_ge50_60,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 60) AS rate_ge100_60,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 90) AS rate_pos_90,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 90) AS rate_ge50_90,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 90) AS rate_ge100_90,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 180) AS rate_pos_180,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 180) AS rate_ge50_180,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 180) AS rate_ge100_180,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 365) AS rate_pos_365,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 365) AS rate_ge50_365,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING), 0) / least(row_number() OVER (PARTITION BY series_id ORDER BY date), 365) AS rate_ge100_365
FROM clean_daily_series
