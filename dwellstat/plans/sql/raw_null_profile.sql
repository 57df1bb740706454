-- Nulls, blank strings and the text NaN in every raw listing column.
SELECT column_name,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE is_text AND regexp_full_match(value, '\s*')) AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE is_text AND value = 'NaN') AS BIGINT) AS nan_text
FROM (
    SELECT 'row_no' AS column_name, CAST(row_no AS VARCHAR) AS value, false AS is_text FROM listings
    UNION ALL SELECT 'ingested_at', CAST(ingested_at AS VARCHAR), false FROM listings
    UNION ALL SELECT 'date', date, true FROM listings
    UNION ALL SELECT 'address', address, true FROM listings
    UNION ALL SELECT 'district', district, true FROM listings
    UNION ALL SELECT 'ward', ward, true FROM listings
    UNION ALL SELECT 'house_type', house_type, true FROM listings
    UNION ALL SELECT 'legal_status', legal_status, true FROM listings
    UNION ALL SELECT 'floors', floors, true FROM listings
    UNION ALL SELECT 'bedrooms', bedrooms, true FROM listings
    UNION ALL SELECT 'area', area, true FROM listings
    UNION ALL SELECT 'length', length, true FROM listings
    UNION ALL SELECT 'width', width, true FROM listings
    UNION ALL SELECT 'price_per_m2', price_per_m2, true FROM listings
)
GROUP BY column_name
