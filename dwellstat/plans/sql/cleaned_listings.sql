-- Typed, valid, distinct listings: the cleaned snapshot.
WITH priced AS (
    SELECT *
    FROM listings
    WHERE contains(price_per_m2, 'triệu') OR contains(price_per_m2, 'tỷ')
),
parsed AS (
    SELECT date, address, district, ward, house_type, legal_status,
           TRY_CAST(replace(replace(regexp_extract(floors, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS floors,
           CASE WHEN contains(lower(bedrooms), 'nhiều hơn') THEN 10
                ELSE TRY_CAST(regexp_extract(bedrooms, '[0-9]+', 0) AS INTEGER) END AS bedrooms,
           TRY_CAST(replace(replace(regexp_extract(area, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS area,
           TRY_CAST(replace(replace(regexp_extract(length, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS length,
           TRY_CAST(replace(replace(regexp_extract(width, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS width,
           CASE WHEN contains(lower(price_per_m2), 'triệu')
                    THEN TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
                WHEN contains(lower(price_per_m2), 'tỷ')
                    THEN 1000 * TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
           END AS price_per_m2
    FROM priced
)
SELECT DISTINCT *
FROM parsed
WHERE price_per_m2 IS NOT NULL AND area IS NOT NULL
  AND area > 0 AND price_per_m2 BETWEEN 1 AND 5000
