-- Rejected raw listings with the first cleaning rule they fail.
WITH parsed AS (
    SELECT row_no,
           coalesce(contains(price_per_m2, 'triệu') OR contains(price_per_m2, 'tỷ'), false) AS unit_ok,
           CASE WHEN contains(lower(price_per_m2), 'triệu')
                    THEN TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
                WHEN contains(lower(price_per_m2), 'tỷ')
                    THEN 1000 * TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
           END AS price_per_m2,
           TRY_CAST(replace(replace(regexp_extract(area, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS area
    FROM listings
),
judged AS (
    SELECT row_no, price_per_m2, area,
           CASE WHEN NOT unit_ok THEN 'unit'
                WHEN price_per_m2 IS NULL OR area IS NULL THEN 'missing'
                WHEN area <= 0 OR price_per_m2 < 1 OR price_per_m2 > 5000 THEN 'range'
           END AS reason
    FROM parsed
)
SELECT row_no, reason, price_per_m2, area
FROM judged
WHERE reason IS NOT NULL
