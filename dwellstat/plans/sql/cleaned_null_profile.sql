-- Null count of every cleaned column, in one row.
SELECT CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS date,
       CAST(count(*) FILTER (WHERE address IS NULL) AS BIGINT) AS address,
       CAST(count(*) FILTER (WHERE district IS NULL) AS BIGINT) AS district,
       CAST(count(*) FILTER (WHERE ward IS NULL) AS BIGINT) AS ward,
       CAST(count(*) FILTER (WHERE house_type IS NULL) AS BIGINT) AS house_type,
       CAST(count(*) FILTER (WHERE legal_status IS NULL) AS BIGINT) AS legal_status,
       CAST(count(*) FILTER (WHERE floors IS NULL) AS BIGINT) AS floors,
       CAST(count(*) FILTER (WHERE bedrooms IS NULL) AS BIGINT) AS bedrooms,
       CAST(count(*) FILTER (WHERE area IS NULL) AS BIGINT) AS area,
       CAST(count(*) FILTER (WHERE length IS NULL) AS BIGINT) AS length,
       CAST(count(*) FILTER (WHERE width IS NULL) AS BIGINT) AS width,
       CAST(count(*) FILTER (WHERE price_per_m2 IS NULL) AS BIGINT) AS price_per_m2
FROM cleaned
