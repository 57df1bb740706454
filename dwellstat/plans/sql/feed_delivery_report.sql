-- Deliveries, data lines, empty lines and lines of the wrong width per feed file.
WITH lines AS (
    SELECT file_name, line_no, line, received_at,
           length(regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '"(?:[^"]|"")*"', '', 'g'), '[^,]', '', 'g')) + 1 AS n_fields
    FROM listing_feed
),
per_file AS (
    SELECT file_name,
           count(*) FILTER (WHERE line_no = 0) AS deliveries,
           min(received_at) AS first_received,
           max(n_fields) FILTER (WHERE line_no = 0) AS header_fields
    FROM lines
    GROUP BY file_name
),
per_line AS (
    SELECT file_name, line_no,
           max(CASE WHEN line = '' THEN 1 ELSE 0 END) AS empty,
           max(n_fields) FILTER (WHERE line <> '') AS n_fields
    FROM lines
    WHERE line_no > 0
    GROUP BY file_name, line_no
)
SELECT f.file_name,
       CAST(f.deliveries AS BIGINT) AS deliveries,
       CAST(count(l.line_no) AS BIGINT) AS data_lines,
       CAST(count(*) FILTER (WHERE l.empty = 1) AS BIGINT) AS empty_lines,
       CAST(count(*) FILTER (WHERE l.n_fields IS NOT NULL AND l.n_fields IS DISTINCT FROM f.header_fields) AS BIGINT) AS bad_width,
       f.first_received
FROM per_file f LEFT JOIN per_line l USING (file_name)
GROUP BY f.file_name, f.deliveries, f.first_received
