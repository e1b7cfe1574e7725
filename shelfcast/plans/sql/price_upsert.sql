-- uses: price_csv_ingest
WITH starting AS (
    SELECT store_id, item_id, wm_yr_wk, avg(sell_price) AS old_price
    FROM weekly_prices WHERE isfinite(sell_price) GROUP BY ALL
), winners AS (
    SELECT * FROM price_csv_ingest JOIN csv_lines USING (line_id) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, wm_yr_wk ORDER BY issued_at DESC, line_id DESC) = 1
)
SELECT store_id, item_id, wm_yr_wk, coalesce(sell_price, old_price) AS sell_price,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN old_price IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       line_id
FROM starting FULL JOIN winners USING (store_id, item_id, wm_yr_wk)
