-- uses: clean_daily_series
-- Calendar, cyclic, Fourier and fixed-holiday features of every clean day.
SELECT series_id, date, year(date)::INT AS year, month(date)::INT AS month, weekofyear(date)::INT AS week_of_year,
       isodow(date)::INT - 1 AS weekday, day(date)::INT AS day_of_month, dayofyear(date)::INT AS day_of_year,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN isodow(date) = 7 THEN 1 ELSE 0 END AS is_sunday,
       CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end,
       CASE WHEN month(date) * 100 + day(date) IN (101, 423, 501, 519, 715, 830, 1029) THEN 1 ELSE 0 END AS is_public_holiday,
       sin(2 * pi() * month(date) / 12.0) AS month_sin, cos(2 * pi() * month(date) / 12.0) AS month_cos,
       sin(2 * pi() * weekofyear(date) / 52.0) AS week_sin, cos(2 * pi() * weekofyear(date) / 52.0) AS week_cos,
       sin(2 * pi() * (isodow(date) - 1) / 7.0) AS weekday_sin, cos(2 * pi() * (isodow(date) - 1) / 7.0) AS weekday_cos,
       sin(2 * pi() * 1 * dayofyear(date) / 365.25) AS doy_sin_1, cos(2 * pi() * 1 * dayofyear(date) / 365.25) AS doy_cos_1,
       sin(2 * pi() * 2 * dayofyear(date) / 365.25) AS doy_sin_2, cos(2 * pi() * 2 * dayofyear(date) / 365.25) AS doy_cos_2,
       sin(2 * pi() * 3 * dayofyear(date) / 365.25) AS doy_sin_3, cos(2 * pi() * 3 * dayofyear(date) / 365.25) AS doy_cos_3
FROM clean_daily_series
