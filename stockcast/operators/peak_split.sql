-- uses: clean_daily_series
-- Routine demand and project peaks above each series' 95th percentile of positive days.
WITH t AS (
  SELECT series_id, quantile_cont(sales_qty, 0.95) AS thr FROM clean_daily_series WHERE sales_qty > 0 GROUP BY 1
)
SELECT c.series_id, c.date, c.sales_qty,
       CASE WHEN c.sales_qty > 0 AND c.sales_qty > t.thr THEN 0.0 ELSE c.sales_qty END AS routine_qty,
       CASE WHEN c.sales_qty > 0 AND c.sales_qty > t.thr THEN c.sales_qty ELSE 0.0 END AS project_peak_qty,
       CASE WHEN c.sales_qty > 0 AND c.sales_qty > t.thr THEN 1 ELSE 0 END::INT AS is_project_peak,
       t.thr AS peak_threshold
FROM clean_daily_series c LEFT JOIN t USING (series_id)
