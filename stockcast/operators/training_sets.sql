-- uses: clean_daily_series, fold_calendar
-- Training rows and weights per fold and history mode, and the refit set with validation days at weight 1.
WITH tr AS (
  SELECT f.series_id, f.test_year, m.mode AS history_mode, d.date, d.sales_qty,
         CASE WHEN m.mode = 'recency_weighted' THEN pow(0.5, date_diff('day', d.date, f.train_end) / 365.0) ELSE 1.0 END AS weight
  FROM fold_calendar f JOIN clean_daily_series d ON d.series_id = f.series_id AND d.date <= f.train_end,
       (VALUES ('full'), ('recent_only'), ('recency_weighted')) m(mode)
  WHERE m.mode <> 'recent_only' OR d.date > f.train_end - 730
), ok AS (
  SELECT series_id, test_year, history_mode FROM tr GROUP BY 1, 2, 3 HAVING count(*) >= 60
), trk AS (
  SELECT tr.* FROM tr JOIN ok USING (series_id, test_year, history_mode)
)
SELECT series_id, test_year, history_mode, 'train' AS set, date, sales_qty, weight FROM trk
UNION ALL
SELECT series_id, test_year, history_mode, 'refit' AS set, date, sales_qty, weight FROM trk
UNION ALL
SELECT ok.series_id, ok.test_year, ok.history_mode, 'refit' AS set, d.date, d.sales_qty, 1.0 AS weight
FROM ok JOIN fold_calendar f ON f.series_id = ok.series_id AND f.test_year = ok.test_year
JOIN clean_daily_series d ON d.series_id = f.series_id AND d.date BETWEEN f.val_start AND f.val_end
