-- uses: known_series, nine_quantiles
SELECT line_id, file_name, status, if(status = 'ok', COLUMNS('^(series_id|quantile|split|f[0-9]+)$'), NULL) AS "\0"
FROM (
    SELECT * REPLACE (
        if(status = 'ok' AND line_id < max(line_id) FILTER (status = 'ok') OVER (PARTITION BY file_name, line_label),
           'superseded', status) AS status)
    FROM (
        SELECT line_id, file_name, line_label, series_id, quantile, split,
               CASE WHEN f IS NULL OR len(f) <> 29 THEN 'field_count' WHEN line_label = 'id' THEN 'header'
                    WHEN series_id IS NULL THEN 'bad_id' WHEN list_count(v) < 28 THEN 'bad_value'
                    ELSE 'ok' END AS status,
               v[1] AS f1, v[2] AS f2, v[3] AS f3, v[4] AS f4, v[5] AS f5, v[6] AS f6, v[7] AS f7, v[8] AS f8,
               v[9] AS f9, v[10] AS f10, v[11] AS f11, v[12] AS f12, v[13] AS f13, v[14] AS f14, v[15] AS f15,
               v[16] AS f16, v[17] AS f17, v[18] AS f18, v[19] AS f19, v[20] AS f20, v[21] AS f21, v[22] AS f22,
               v[23] AS f23, v[24] AS f24, v[25] AS f25, v[26] AS f26, v[27] AS f27, v[28] AS f28
        FROM (
            SELECT *, if(id_last, f[29], f[1]) AS line_label,
                   [if(regexp_full_match(x, '-?[0-9]{1,20}(\.[0-9]{1,20})?([eE][-+]?[0-9]{1,2})?'),
                       try_cast(x AS DOUBLE), NULL) FOR x IN if(id_last, f[1:28], f[2:29])] AS v
            FROM (
                SELECT *, coalesce(bool_or(len(f) = 29 AND f[29] = 'id') OVER (PARTITION BY file_name), false) AS id_last
                FROM (SELECT *, [trim(x, ' ' || chr(13)) FOR x IN string_split(raw_line, ',')] AS f FROM submission_lines)
            )
        )
        LEFT JOIN (
            SELECT DISTINCT id AS series_id, quantile, split, concat_ws('_', id, quantile, split) AS line_label
            FROM known_series, nine_quantiles, (VALUES ('validation'), ('evaluation')) splits(split)
        ) USING (line_label)
    )
)
