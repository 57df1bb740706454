-- Unit price in millions of VND per m2 for every raw listing.
WITH parsed AS (
    SELECT row_no,
           lower(price_per_m2) AS lowered,
           TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS number
    FROM listings
)
SELECT row_no,
       CASE WHEN contains(lowered, 'triệu') THEN number
            WHEN contains(lowered, 'tỷ') THEN number * 1000
       END AS price_per_m2
FROM parsed
