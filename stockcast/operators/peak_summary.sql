-- uses: clean_daily_series, peak_split
-- What removing project peaks does to each series' totals, positive days and zero rate.
SELECT series_id, 'positive_sales_gt_P95' AS peak_rule, any_value(peak_threshold) AS peak_threshold,
       count(*)::BIGINT AS n_rows, sum(sales_qty) AS original_total, sum(routine_qty) AS routine_total,
       sum(project_peak_qty) AS peak_total, sum(is_project_peak)::BIGINT AS peak_days,
       CASE WHEN sum(sales_qty) <> 0 THEN round(100.0 * sum(project_peak_qty) / sum(sales_qty), 2) END AS peak_share_pct,
       count(*) FILTER (WHERE sales_qty > 0)::BIGINT AS positive_days_original,
       count(*) FILTER (WHERE routine_qty > 0)::BIGINT AS positive_days_routine,
       round(100.0 * count(*) FILTER (WHERE sales_qty = 0) / count(*), 2) AS zero_pct_original,
       round(100.0 * count(*) FILTER (WHERE routine_qty = 0) / count(*), 2) AS zero_pct_routine
FROM peak_split GROUP BY series_id
