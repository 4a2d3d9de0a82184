-- Per series: what cleaning the daily extract removed, added, filled, clipped and cut.
SELECT series_id,
       count(*)::BIGINT AS rows_in,
       (count(*) - count(DISTINCT date))::BIGINT AS duplicates_dropped,
       (date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date))::BIGINT AS days_added,
       (SELECT count(*) FROM (SELECT * FROM daily_demand k WHERE k.series_id = r.series_id
          QUALIFY row_number() OVER (PARTITION BY date ORDER BY seq DESC) = 1) x WHERE x.sales_qty IS NULL)::BIGINT AS null_qty_filled,
       (SELECT count(*) FROM (SELECT * FROM daily_demand k WHERE k.series_id = r.series_id
          QUALIFY row_number() OVER (PARTITION BY date ORDER BY seq DESC) = 1) x WHERE x.sales_qty < 0)::BIGINT AS negatives_clipped,
       greatest(date_diff('day', DATE '2025-12-02', max(date)), 0)::BIGINT AS days_cut,
       greatest(date_diff('day', min(date), least(max(date), DATE '2025-12-02')) + 1, 0)::BIGINT AS rows_out
FROM daily_demand r
GROUP BY series_id
