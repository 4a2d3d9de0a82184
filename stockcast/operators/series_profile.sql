-- uses: clean_daily_series
-- Span, totals, zero share, intermittency and demand class of each clean series.
SELECT series_id, first_date, last_date, n_days, total_qty, mean_qty, median_qty, max_qty,
       zero_days, positive_days,
       round(100.0 * zero_days / n_days, 2) AS zero_pct,
       round(100.0 * positive_days / n_days, 2) AS positive_pct,
       round(adi, 3) AS adi, round(cv2, 3) AS cv2,
       CASE WHEN adi IS NULL THEN 'n/a'
            WHEN adi >= 1.32 AND cv2 >= 0.49 THEN 'lumpy'
            WHEN adi >= 1.32 THEN 'intermittent'
            WHEN cv2 >= 0.49 THEN 'erratic' ELSE 'smooth' END AS demand_class,
       days_ge_50, days_ge_100
FROM (
  SELECT series_id, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS n_days,
         sum(sales_qty) AS total_qty, avg(sales_qty) AS mean_qty, median(sales_qty)::DOUBLE AS median_qty,
         max(sales_qty) AS max_qty,
         count(*) FILTER (WHERE sales_qty = 0)::BIGINT AS zero_days,
         count(*) FILTER (WHERE sales_qty > 0)::BIGINT AS positive_days,
         CASE WHEN count(*) FILTER (WHERE sales_qty > 0) >= 2 THEN
              date_diff('day', min(date) FILTER (WHERE sales_qty > 0), max(date) FILTER (WHERE sales_qty > 0))
              / (count(*) FILTER (WHERE sales_qty > 0) - 1) END AS adi,
         CASE WHEN count(*) FILTER (WHERE sales_qty > 0) >= 2 THEN
              var_samp(sales_qty) FILTER (WHERE sales_qty > 0) / pow(avg(sales_qty) FILTER (WHERE sales_qty > 0), 2) END AS cv2,
         count(*) FILTER (WHERE sales_qty >= 50)::BIGINT AS days_ge_50,
         count(*) FILTER (WHERE sales_qty >= 100)::BIGINT AS days_ge_100
  FROM clean_daily_series GROUP BY series_id
) s
