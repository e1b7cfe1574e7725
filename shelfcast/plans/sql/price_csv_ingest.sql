-- uses: line_fields
SELECT line_id,
       CASE WHEN f IS NULL OR len(f) <> 4 THEN 'field_count' WHEN f[1] = 'store_id' THEN 'header'
            WHEN f[1] = '' OR f[2] = '' THEN 'bad_key' WHEN NOT regexp_full_match(f[3], '[0-9]{1,9}') THEN 'bad_week'
            WHEN NOT regexp_full_match(f[4], '[0-9]{1,9}(\.[0-9]{1,9})?') THEN 'bad_price' ELSE 'ok' END AS status,
       if(status = 'ok', f[1], NULL) AS store_id, if(status = 'ok', f[2], NULL) AS item_id,
       if(status = 'ok', f[3], NULL)::BIGINT AS wm_yr_wk, if(status = 'ok', f[4], NULL)::DOUBLE AS sell_price
FROM line_fields WHERE kind = 'prices'
