-- uses: clean_daily_series
-- Days since the last strictly earlier sale, 50+ and 100+ day, and the last earlier sale quantity.
SELECT series_id, date,
       date_diff('day', max(CASE WHEN sales_qty > 0 THEN date END) OVER p, date)::INT AS days_since_pos,
       date_diff('day', max(CASE WHEN sales_qty >= 50 THEN date END) OVER p, date)::INT AS days_since_ge50,
       date_diff('day', max(CASE WHEN sales_qty >= 100 THEN date END) OVER p, date)::INT AS days_since_ge100,
       last_value(CASE WHEN sales_qty > 0 THEN sales_qty END IGNORE NULLS) OVER p AS last_positive_qty
FROM clean_daily_series
WINDOW p AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
