-- uses: clean_daily_series, fold_calendar
-- Per fold: the validation forecast's history (train less its last n_val days when longer) and horizon,
-- and the test forecast's history (all days before the test span) and horizon.
SELECT series_id, test_year, 'val' AS split,
       CASE WHEN n_train > n_val THEN train_end - CAST(n_val AS INTEGER) ELSE train_end END AS hist_end,
       val_start AS hz_start, val_end AS hz_end
FROM fold_calendar
UNION ALL
SELECT series_id, test_year, 'test' AS split, test_start - 1 AS hist_end, test_start AS hz_start, test_end AS hz_end
FROM fold_calendar
