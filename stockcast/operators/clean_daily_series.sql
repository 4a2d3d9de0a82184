-- A gap-free, deduplicated, non-negative daily series per series_id with filled covariates, up to the cutoff.
SELECT series_id, date, sales_qty, is_religious_holiday, pre_holiday_3d, post_holiday_3d,
       production_plan, stock_proxy, is_covid_period, is_public_holiday
FROM (
  SELECT d.series_id, d.date,
         greatest(coalesce(k.sales_qty, 0), 0)::DOUBLE AS sales_qty,
         coalesce(last_value(k.is_religious_holiday IGNORE NULLS) OVER w, first_value(k.is_religious_holiday IGNORE NULLS) OVER wa, 0)::INT AS is_religious_holiday,
         coalesce(last_value(k.pre_holiday_3d IGNORE NULLS) OVER w, first_value(k.pre_holiday_3d IGNORE NULLS) OVER wa, 0)::INT AS pre_holiday_3d,
         coalesce(last_value(k.post_holiday_3d IGNORE NULLS) OVER w, first_value(k.post_holiday_3d IGNORE NULLS) OVER wa, 0)::INT AS post_holiday_3d,
         coalesce(last_value(k.production_plan IGNORE NULLS) OVER w, first_value(k.production_plan IGNORE NULLS) OVER wa, 0)::DOUBLE AS production_plan,
         coalesce(last_value(k.stock_proxy IGNORE NULLS) OVER w, first_value(k.stock_proxy IGNORE NULLS) OVER wa, 0)::DOUBLE AS stock_proxy,
         coalesce(last_value(k.is_covid_period IGNORE NULLS) OVER w, first_value(k.is_covid_period IGNORE NULLS) OVER wa, 0)::INT AS is_covid_period,
         CASE WHEN month(d.date) * 100 + day(d.date) IN (101, 423, 501, 519, 715, 830, 1029) THEN 1 ELSE 0 END AS is_public_holiday
  FROM (
    SELECT series_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily_demand GROUP BY series_id
  ) d
  LEFT JOIN (
    SELECT * FROM daily_demand
    QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY seq DESC) = 1
  ) k ON k.series_id = d.series_id AND k.date = d.date
  WINDOW w AS (PARTITION BY d.series_id ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wa AS (PARTITION BY d.series_id ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) t
WHERE date <= DATE '2025-12-02'
