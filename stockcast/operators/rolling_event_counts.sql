-- uses: clean_daily_series
-- Counts of selling, 50+ and 100+ days over the previous 7 to 365 days.
SELECT series_id, date,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_7,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_7,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_7,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_14,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_14,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_14,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_21,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_21,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_21,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_30,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_30,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_30,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_45,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_45,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 45 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_45,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_60,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_60,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_60,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_90,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_90,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_90,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_120,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_120,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 120 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_120,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_180,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_180,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 180 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_180,
       coalesce(count(*) FILTER (WHERE sales_qty > 0) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_pos_365,
       coalesce(count(*) FILTER (WHERE sales_qty >= 50) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge50_365,
       coalesce(count(*) FILTER (WHERE sales_qty >= 100) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS cnt_ge100_365
FROM clean_daily_series
