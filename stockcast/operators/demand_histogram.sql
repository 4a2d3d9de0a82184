-- uses: clean_daily_series
-- 40 equal-width bins of each series' positive daily demand, empty bins included.
SELECT r.series_id, b.bin::INT AS bin, r.lo + (b.bin - 1) * r.w AS bin_lo, r.lo + b.bin * r.w AS bin_hi,
       (SELECT count(*) FROM clean_daily_series c
         WHERE c.series_id = r.series_id AND c.sales_qty > 0
           AND least(floor((c.sales_qty - r.lo) / r.w) + 1, 40) = b.bin)::BIGINT AS n_days
FROM (
  SELECT series_id, lo, hi, (hi - lo) / 40 AS w FROM (
    SELECT series_id,
           CASE WHEN min(sales_qty) = max(sales_qty) THEN min(sales_qty) - 0.5 ELSE min(sales_qty) END AS lo,
           CASE WHEN min(sales_qty) = max(sales_qty) THEN max(sales_qty) + 0.5 ELSE max(sales_qty) END AS hi
    FROM clean_daily_series WHERE sales_qty > 0 GROUP BY series_id)
) r, range(1, 41) b(bin)
