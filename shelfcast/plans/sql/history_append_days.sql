-- uses: history_cells, scans_to_dense_panel
PIVOT (
    SELECT item_id, store_id, old_total, old_nulls, day, units
    FROM (SELECT item_id, store_id, coalesce(sum(units), 0)::BIGINT AS old_total,
                 count_if(units IS NULL)::INT AS old_nulls
          FROM history_cells WHERE day <= 1913 GROUP BY ALL)
    JOIN scans_to_dense_panel USING (item_id, store_id)
) ON day IN (
    1914 AS d_1914, 1915 AS d_1915, 1916 AS d_1916, 1917 AS d_1917, 1918 AS d_1918, 1919 AS d_1919,
    1920 AS d_1920, 1921 AS d_1921, 1922 AS d_1922, 1923 AS d_1923, 1924 AS d_1924, 1925 AS d_1925,
    1926 AS d_1926, 1927 AS d_1927, 1928 AS d_1928, 1929 AS d_1929, 1930 AS d_1930, 1931 AS d_1931,
    1932 AS d_1932, 1933 AS d_1933, 1934 AS d_1934, 1935 AS d_1935, 1936 AS d_1936, 1937 AS d_1937,
    1938 AS d_1938, 1939 AS d_1939, 1940 AS d_1940, 1941 AS d_1941
) USING first(units)
