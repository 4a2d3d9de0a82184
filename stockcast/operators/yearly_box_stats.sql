-- uses: clean_daily_series
-- Quartiles, 1.5-IQR whiskers and outliers of daily demand per series and year.
WITH q AS (
  SELECT series_id, year(date)::INT AS year,
         quantile_cont(sales_qty, 0.25) AS q1, quantile_cont(sales_qty, 0.5) AS median, quantile_cont(sales_qty, 0.75) AS q3
  FROM clean_daily_series GROUP BY 1, 2
), w AS (
  SELECT q.*, (SELECT min(sales_qty) FROM clean_daily_series c WHERE c.series_id = q.series_id AND year(c.date) = q.year
                 AND c.sales_qty >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
              (SELECT max(sales_qty) FROM clean_daily_series c WHERE c.series_id = q.series_id AND year(c.date) = q.year
                 AND c.sales_qty <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
  FROM q
)
SELECT w.series_id, w.year, q1, median, q3, whisker_lo, whisker_hi,
       (SELECT count(*) FROM clean_daily_series c WHERE c.series_id = w.series_id AND year(c.date) = w.year
          AND (c.sales_qty < w.whisker_lo OR c.sales_qty > w.whisker_hi))::BIGINT AS n_outliers,
       (SELECT max(sales_qty) FROM clean_daily_series c WHERE c.series_id = w.series_id AND year(c.date) = w.year
          AND (c.sales_qty < w.whisker_lo OR c.sales_qty > w.whisker_hi)) AS max_outlier
FROM w
