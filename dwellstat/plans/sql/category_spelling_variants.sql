-- Category values that differ only in case, surrounding white space or Unicode composition.
WITH stacked AS (
    SELECT 'district' AS column_name, district AS value FROM listings
    UNION ALL SELECT 'ward', ward FROM listings
    UNION ALL SELECT 'house_type', house_type FROM listings
    UNION ALL SELECT 'legal_status', legal_status FROM listings
),
spellings AS (
    SELECT column_name, value, count(*) AS n
    FROM stacked
    WHERE value IS NOT NULL
    GROUP BY column_name, value
)
SELECT column_name,
       lower(nfc_normalize(regexp_replace(value, '^\s+|\s+$', '', 'g'))) AS canonical,
       CAST(count(*) AS BIGINT) AS spellings,
       CAST(sum(n) AS BIGINT) AS rows
FROM spellings
GROUP BY ALL
HAVING count(*) >= 2
