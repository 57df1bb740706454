-- Area, length, width and floors texts as decimal-comma numbers, units ignored.
SELECT row_no,
       TRY_CAST(replace(replace(regexp_extract(area, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS area,
       TRY_CAST(replace(replace(regexp_extract(length, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS length,
       TRY_CAST(replace(replace(regexp_extract(width, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS width,
       TRY_CAST(replace(replace(regexp_extract(floors, '[0-9,.]+', 0), '.', ''), ',', '.') AS DOUBLE) AS floors
FROM listings
