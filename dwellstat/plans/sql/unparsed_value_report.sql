-- Present raw numeric values that do not parse, per column.
WITH parsed AS (
    SELECT price_per_m2, area, length, width, floors, bedrooms,
           CASE WHEN contains(lower(price_per_m2), 'triệu')
                    THEN TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
                WHEN contains(lower(price_per_m2), 'tỷ')
                    THEN 1000 * TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
           END AS p_price,
           TRY_CAST(replace(replace(regexp_extract(area, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS p_area,
           TRY_CAST(replace(replace(regexp_extract(length, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS p_length,
           TRY_CAST(replace(replace(regexp_extract(width, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS p_width,
           TRY_CAST(replace(replace(regexp_extract(floors, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS p_floors,
           CASE WHEN contains(lower(bedrooms), 'nhiều hơn') THEN 10
                ELSE TRY_CAST(regexp_extract(bedrooms, '[0-9]+', 0) AS INTEGER) END AS p_bedrooms
    FROM listings
)
SELECT 'price_per_m2' AS column_name, CAST(count(price_per_m2) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE price_per_m2 IS NOT NULL AND p_price IS NULL) AS BIGINT) AS unparsed FROM parsed
UNION ALL SELECT 'area', count(area), count(*) FILTER (WHERE area IS NOT NULL AND p_area IS NULL) FROM parsed
UNION ALL SELECT 'length', count(length), count(*) FILTER (WHERE length IS NOT NULL AND p_length IS NULL) FROM parsed
UNION ALL SELECT 'width', count(width), count(*) FILTER (WHERE width IS NOT NULL AND p_width IS NULL) FROM parsed
UNION ALL SELECT 'floors', count(floors), count(*) FILTER (WHERE floors IS NOT NULL AND p_floors IS NULL) FROM parsed
UNION ALL SELECT 'bedrooms', count(bedrooms), count(*) FILTER (WHERE bedrooms IS NOT NULL AND p_bedrooms IS NULL) FROM parsed
