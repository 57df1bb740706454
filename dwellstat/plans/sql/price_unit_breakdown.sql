-- Raw listings by the unit their price text names, with parse and range counts.
WITH classed AS (
    SELECT CASE WHEN price_per_m2 IS NULL THEN 'null'
                WHEN contains(price_per_m2, 'triệu') THEN 'million'
                WHEN contains(price_per_m2, 'tỷ') THEN 'billion'
                WHEN contains(lower(price_per_m2), 'triệu') THEN 'million_other_case'
                ELSE 'other' END AS unit_class,
           CASE WHEN contains(lower(price_per_m2), 'triệu')
                    THEN TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
                WHEN contains(lower(price_per_m2), 'tỷ')
                    THEN 1000 * TRY_CAST(replace(replace(regexp_extract(price_per_m2, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE)
           END AS p
    FROM listings
)
SELECT unit_class, CAST(count(*) AS BIGINT) AS rows, CAST(count(p) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE p BETWEEN 1 AND 5000) AS BIGINT) AS in_range
FROM classed
GROUP BY unit_class
