-- Rows before and after the unit filter, the validity rules and deduplication.
WITH parsed AS (
    SELECT coalesce(contains(price_per_m2, 'triệu') OR contains(price_per_m2, 'tỷ'), false) AS unit_ok,
           CASE WHEN contains(lower(price_per_m2), 'triệu')
                    THEN TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
                WHEN contains(lower(price_per_m2), 'tỷ')
                    THEN 1000 * TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
           END AS p,
           TRY_CAST(replace(replace(regexp_extract(area, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS a
    FROM listings
),
counts AS (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (WHERE unit_ok) AS priced_rows,
           count(*) FILTER (WHERE unit_ok AND p IS NOT NULL AND a IS NOT NULL AND a > 0 AND p BETWEEN 1 AND 5000) AS valid_rows,
           (SELECT count(*) FROM cleaned) AS cleaned_rows
    FROM parsed
)
SELECT 'unit_filter' AS step, CAST(raw_rows AS BIGINT) AS rows_before, CAST(priced_rows AS BIGINT) AS rows_after,
       CAST(raw_rows - priced_rows AS BIGINT) AS rows_removed FROM counts
UNION ALL SELECT 'validity', priced_rows, valid_rows, priced_rows - valid_rows FROM counts
UNION ALL SELECT 'duplicates', valid_rows, cleaned_rows, valid_rows - cleaned_rows FROM counts
