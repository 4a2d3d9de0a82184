-- uses: clean_daily_series, fold_calendar
-- Scaled 30-day look-back windows of each series' train days per fold, with the day's scaled value and the scale.
WITH span AS (
  SELECT f.series_id, f.test_year, f.train_end, d.date, ln(1 + d.sales_qty) AS l
  FROM fold_calendar f JOIN clean_daily_series d
    ON d.series_id = f.series_id AND d.date BETWEEN f.train_start AND f.val_end
), scaled AS (
  SELECT *, avg(l) OVER (PARTITION BY series_id, test_year) AS scale_mean,
            stddev_pop(l) OVER (PARTITION BY series_id, test_year) AS scale_sd
  FROM span
), train AS (
  SELECT series_id, test_year, date, (l - scale_mean) / (scale_sd + 1e-6) AS s, scale_mean, scale_sd
  FROM scaled WHERE date <= train_end
), framed AS (
  SELECT *, list(s) OVER (PARTITION BY series_id, test_year ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS "window"
  FROM train
)
SELECT series_id, CAST(test_year AS INTEGER) AS test_year, date, "window", s AS target, scale_mean, scale_sd
FROM framed WHERE len("window") = 30
