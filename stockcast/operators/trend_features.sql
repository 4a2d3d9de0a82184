-- uses: clean_daily_series
-- Day index within each series and the regime index, zero before 2023-01-01.
SELECT series_id, date, t::INT AS t, CASE WHEN date >= DATE '2023-01-01' THEN t ELSE 0 END::INT AS regime_t
FROM (SELECT series_id, date, row_number() OVER (PARTITION BY series_id ORDER BY date) - 1 AS t FROM clean_daily_series)
