-- Bedroom counts; any "more than" text counts as ten.
SELECT row_no,
       CASE WHEN contains(lower(bedrooms), 'nhiều hơn') THEN 10
            ELSE TRY_CAST(regexp_extract(bedrooms, '[0-9]+', 0) AS INTEGER)
       END AS bedrooms
FROM listings
