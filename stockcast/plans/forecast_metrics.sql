-- uses: clean_daily_series, lines_daily_demand, latest_forecast_submissions, scored_submissions
-- Fifteen accuracy, bias, occurrence and peak metrics per series, source and year.
WITH r AS (
  SELECT series_id, source, year(date)::INT AS year, date, y_true AS y, greatest(y_pred, 0) AS p,
         date + CAST(7 - isodow(date) AS INTEGER) AS wk, last_day(date) AS mo
  FROM scored_submissions
), k AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, source, year ORDER BY y DESC, date DESC) AS rk FROM r
), wk AS (
  SELECT series_id, source, year, sum(abs(sy - sp)) AS e, sum(abs(sy)) AS d
  FROM (SELECT series_id, source, year, wk, sum(y) AS sy, sum(p) AS sp FROM r GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3
), mo AS (
  SELECT series_id, source, year, sum(abs(sy - sp)) AS e, sum(abs(sy)) AS d
  FROM (SELECT series_id, source, year, mo, sum(y) AS sy, sum(p) AS sp FROM r GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3
), a AS (
  SELECT series_id, source, year, count(*) AS n_obs,
         sum(abs(y - p)) AS ae, sum(abs(y)) AS ay, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
         sum(y) AS sy, sum(p) AS sp,
         count(*) FILTER (WHERE y > 0 AND p > 0.5) AS tp, count(*) FILTER (WHERE p > 0.5) AS pp, count(*) FILTER (WHERE y > 0) AS ap,
         sum(p) FILTER (WHERE rk <= 30) AS cp, sum(y) FILTER (WHERE rk <= 30) AS cy,
         count(*) FILTER (WHERE y >= 50) AS n50, count(*) FILTER (WHERE y >= 50 AND p < y) AS u50, avg(abs(y - p)) FILTER (WHERE y >= 50) AS pk50,
         count(*) FILTER (WHERE y >= 100) AS n100, count(*) FILTER (WHERE y >= 100 AND p < y) AS u100, avg(abs(y - p)) FILTER (WHERE y >= 100) AS pk100
  FROM k GROUP BY 1, 2, 3
), s AS (
  SELECT a.*, coalesce(CASE WHEN pp <> 0 THEN tp / pp END, 0.0) AS prec, coalesce(CASE WHEN ap <> 0 THEN tp / ap END, 0.0) AS rec,
         CASE WHEN wk.d <> 0 THEN wk.e / wk.d END AS weekly_wape, CASE WHEN mo.d <> 0 THEN mo.e / mo.d END AS monthly_wape
  FROM a JOIN wk USING (series_id, source, year) JOIN mo USING (series_id, source, year)
)
SELECT series_id, source, year,
       CASE WHEN ay <> 0 THEN ae / ay END AS wape, weekly_wape, monthly_wape, mae, rmse,
       CASE WHEN sy <> 0 THEN 100.0 * (sp - sy) / sy END AS bias_pct,
       CASE WHEN sy <> 0 THEN sp / sy END AS pred_true_ratio,
       prec AS precision, rec AS recall, coalesce(CASE WHEN prec + rec <> 0 THEN 2 * prec * rec / (prec + rec) END, 0.0) AS f1,
       CASE WHEN cy <> 0 THEN cp / cy END AS top_n_capture,
       CASE WHEN n50 <> 0 THEN u50 / n50 END AS under50_rate, CASE WHEN n100 <> 0 THEN u100 / n100 END AS under100_rate,
       pk50 AS peak_mae_50, pk100 AS peak_mae_100, n_obs::BIGINT AS n_obs
FROM s
