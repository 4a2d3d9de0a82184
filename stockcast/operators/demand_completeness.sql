-- For each sales day and age, the rows loaded by then are cleaned anew.
WITH versions AS (
    SELECT 'lines' AS feed, line_id::VARCHAR AS item, series_id, sold_at::DATE AS day, sales_qty, epoch_us(loaded_at) AS version, loaded_at::DATE AS loaded_on
    FROM invoice_lines
    UNION
    SELECT 'daily', series_id || ' ' || date, series_id, date, sales_qty, seq, loaded_at::DATE FROM daily_demand
),
days AS (
    SELECT DISTINCT feed, series_id, day FROM versions JOIN (SELECT feed, max(loaded_on) AS last_load FROM versions GROUP BY feed) USING (feed)
    WHERE last_load - day >= 60
),
items AS (SELECT DISTINCT feed, series_id, day, item FROM days JOIN versions USING (feed, series_id, day)),
ages AS (SELECT unnest(range(61))::INT AS age UNION ALL SELECT 1000000),
seen AS (
    SELECT i.feed, i.series_id, i.day, age, i.item, arg_max({'series_id': v.series_id, 'day': v.day, 'qty': coalesce(v.sales_qty, 0)}, v.version) AS latest
    FROM items i CROSS JOIN ages JOIN versions v ON v.feed = i.feed AND v.item = i.item AND v.loaded_on - i.day <= age
    GROUP BY ALL
),
sums AS (
    SELECT feed, series_id, day, age, greatest(sum(latest.qty), 0) AS qty FROM seen WHERE latest.series_id = series_id AND latest.day = day GROUP BY ALL
),
known AS (
    SELECT feed, age, coalesce(s.qty, 0) AS qty, coalesce(f.qty, 0) AS final
    FROM days CROSS JOIN ages
    LEFT JOIN sums s USING (feed, series_id, day, age)
    LEFT JOIN (SELECT * EXCLUDE (age) FROM sums WHERE age = 1000000) f USING (feed, series_id, day)
    WHERE age <= 60
)
SELECT feed, age, count(*) AS n_days, count(*) FILTER (abs(qty - final) < 0.000001) AS n_complete, sum(qty) AS known_qty, sum(final) AS final_qty,
    CASE WHEN sum(final) <> 0 THEN 100 * sum(abs(qty - final)) / sum(final) END AS error_pct
FROM known GROUP BY feed, age
