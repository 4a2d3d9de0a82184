-- uses: clean_daily_series
-- Train, validation and test spans per series and test year 2023-2025, kept when each has 30 days.
WITH s AS (SELECT series_id, min(date) AS f, max(date) AS l FROM clean_daily_series GROUP BY 1),
y AS (
  SELECT s.*, ty AS test_year, make_date(ty, 1, 1) AS ts_n, least(make_date(ty, 12, 31), l) AS te_n
  FROM s, (VALUES (2023), (2024), (2025)) t(ty)
),
b AS (
  SELECT series_id, test_year::INT AS test_year,
         f AS train_start, least(ts_n - 366, l) AS train_end,
         greatest(ts_n - 365, f) AS val_start, least(ts_n - 1, l) AS val_end,
         greatest(ts_n, f) AS test_start, te_n AS test_end
  FROM y
)
SELECT series_id, test_year, train_start, train_end, val_start, val_end, test_start, test_end,
       greatest(date_diff('day', train_start, train_end) + 1, 0)::BIGINT AS n_train,
       greatest(date_diff('day', val_start, val_end) + 1, 0)::BIGINT AS n_val,
       greatest(date_diff('day', test_start, test_end) + 1, 0)::BIGINT AS n_test
FROM b
WHERE date_diff('day', train_start, train_end) + 1 >= 30
  AND date_diff('day', val_start, val_end) + 1 >= 30
  AND date_diff('day', test_start, test_end) + 1 >= 30
