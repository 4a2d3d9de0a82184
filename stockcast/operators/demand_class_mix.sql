-- uses: clean_daily_series, lines_daily_demand
-- Series count and volume per site, product group and demand class, over both feeds.
WITH allc AS (SELECT * FROM clean_daily_series UNION ALL SELECT * FROM lines_daily_demand),
prof AS (
  SELECT series_id, sum(sales_qty) AS total_qty,
         CASE WHEN count(*) FILTER (WHERE sales_qty > 0) >= 2 THEN
              date_diff('day', min(date) FILTER (WHERE sales_qty > 0), max(date) FILTER (WHERE sales_qty > 0))
              / (count(*) FILTER (WHERE sales_qty > 0) - 1) END AS adi,
         CASE WHEN count(*) FILTER (WHERE sales_qty > 0) >= 2 THEN
              var_samp(sales_qty) FILTER (WHERE sales_qty > 0) / pow(avg(sales_qty) FILTER (WHERE sales_qty > 0), 2) END AS cv2
  FROM allc GROUP BY 1
), cls AS (
  SELECT p.series_id, p.total_qty, upper(trim(c.site_code)) AS site, c.product_group,
         CASE WHEN adi IS NULL THEN 'n/a' WHEN adi >= 1.32 AND cv2 >= 0.49 THEN 'lumpy'
              WHEN adi >= 1.32 THEN 'intermittent' WHEN cv2 >= 0.49 THEN 'erratic' ELSE 'smooth' END AS demand_class
  FROM prof p JOIN series_catalog c USING (series_id)
)
SELECT site, product_group, demand_class, count(*)::BIGINT AS n_series, sum(total_qty) AS total_qty,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY site, product_group) AS share_pct
FROM cls GROUP BY 1, 2, 3
