-- Row and column counts of the raw and the cleaned listings (cleaned is the cleaned_listings result).
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count, 14 AS column_count FROM listings
UNION ALL
SELECT 'cleaned', CAST(count(*) AS BIGINT), 12 FROM cleaned
