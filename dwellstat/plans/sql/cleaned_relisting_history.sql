-- Homes listed on two or more days; a day counts once however its date is written.
WITH dated AS (
    SELECT DISTINCT address, district, ward, house_type, legal_status, floors, bedrooms, area, length, width,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE)
                WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS day,
           price_per_m2
    FROM cleaned
    WHERE address IS NOT NULL
)
SELECT address, district, ward, house_type, legal_status, floors, bedrooms, area, length, width,
       count(*) AS offers, min(day) AS first_date, max(day) AS last_date,
       arg_min(price_per_m2, (day, price_per_m2)) AS first_price,
       arg_min(price_per_m2, (-date_diff('day', DATE '1970-01-01', day), price_per_m2)) AS last_price
FROM dated
WHERE day IS NOT NULL
GROUP BY ALL
HAVING min(day) < max(day)
