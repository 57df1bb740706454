-- Count, mean, sample standard deviation, min and max of each numeric cleaned column.
WITH stacked AS (
    SELECT 'area' AS column_name, area AS v FROM cleaned
    UNION ALL SELECT 'length', length FROM cleaned
    UNION ALL SELECT 'width', width FROM cleaned
    UNION ALL SELECT 'floors', floors FROM cleaned
    UNION ALL SELECT 'bedrooms', CAST(bedrooms AS DOUBLE) FROM cleaned
    UNION ALL SELECT 'price_per_m2', price_per_m2 FROM cleaned
)
SELECT column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM stacked
GROUP BY column_name
