-- uses: line_fields
WITH checked AS (
    SELECT *, CASE WHEN f IS NULL OR len(f) <> 1947 THEN 'field_count' WHEN f[1] = 'id' THEN 'header'
                   WHEN f[2] = '' OR f[5] = '' THEN 'bad_key'
                   WHEN len([x FOR x IN f[7:] IF NOT regexp_full_match(x, '(-?[0-9]{1,9})?')]) > 0 THEN 'bad_count'
              END AS defect
    FROM line_fields WHERE kind = 'history'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY defect, f[2], f[5] ORDER BY issued_at DESC, line_id DESC) AS age,
           coalesce(defect, if(age = 1, 'ok', 'superseded')) AS status
    FROM checked
), accepted AS (
    SELECT line_id, item_id, store_id, count_if(units IS NULL)::INT AS null_days,
           coalesce(sum(units), 0)::BIGINT AS total_units, (min(day) FILTER (units > 0))::INT AS first_sale_day
    FROM (SELECT line_id, f[2] AS item_id, f[5] AS store_id, unnest(range(1, 1942)) AS day,
                 try_cast(unnest(f[7:]) AS INT) AS units
          FROM ranked WHERE status = 'ok')
    GROUP BY ALL
)
SELECT line_id, status, accepted.* EXCLUDE (line_id) FROM ranked LEFT JOIN accepted USING (line_id)
