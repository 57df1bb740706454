-- Exact lower quartile, median and upper quartile of each numeric cleaned column:
-- the smallest value with at least p * n values at or below it.
WITH stacked AS (
    SELECT 'area' AS column_name, area AS v FROM cleaned
    UNION ALL SELECT 'length', length FROM cleaned
    UNION ALL SELECT 'width', width FROM cleaned
    UNION ALL SELECT 'floors', floors FROM cleaned
    UNION ALL SELECT 'bedrooms', CAST(bedrooms AS DOUBLE) FROM cleaned
    UNION ALL SELECT 'price_per_m2', price_per_m2 FROM cleaned
),
ranked AS (
    SELECT column_name, v,
           row_number() OVER (PARTITION BY column_name ORDER BY v) AS r,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM stacked
    WHERE v IS NOT NULL
),
probs AS (
    SELECT * FROM (VALUES ('area'), ('length'), ('width'), ('floors'), ('bedrooms'), ('price_per_m2')) c(column_name),
                  (VALUES (0.25), (0.5), (0.75)) p(prob)
)
SELECT p.column_name, CAST(p.prob AS DOUBLE) AS prob, r.v AS value
FROM probs p
LEFT JOIN ranked r
  ON r.column_name = p.column_name AND r.r = greatest(1, CAST(ceil(p.prob * r.n) AS BIGINT))
