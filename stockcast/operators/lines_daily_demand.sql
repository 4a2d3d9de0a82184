-- Clean daily series of line-fed series from the latest version of each invoice line.
SELECT d.series_id, d.date,
       greatest(coalesce(t.qty, 0), 0)::DOUBLE AS sales_qty,
       coalesce(c.is_religious_holiday, 0)::INT AS is_religious_holiday,
       coalesce(c.pre_holiday_3d, 0)::INT AS pre_holiday_3d,
       coalesce(c.post_holiday_3d, 0)::INT AS post_holiday_3d,
       0.0::DOUBLE AS production_plan,
       0.0::DOUBLE AS stock_proxy,
       coalesce(c.is_covid_period, 0)::INT AS is_covid_period,
       coalesce(c.is_public_holiday, 0)::INT AS is_public_holiday
FROM (
  SELECT series_id, unnest(generate_series(min(sold_at::DATE), max(sold_at::DATE), INTERVAL 1 DAY))::DATE AS date
  FROM invoice_lines GROUP BY series_id
) d
LEFT JOIN (
  SELECT series_id, sold_at::DATE AS date, sum(coalesce(sales_qty, 0)) AS qty
  FROM (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1) l
  GROUP BY 1, 2
) t ON t.series_id = d.series_id AND t.date = d.date
LEFT JOIN holiday_calendar c ON c.cal_date = d.date
WHERE d.date <= DATE '2025-12-02'
