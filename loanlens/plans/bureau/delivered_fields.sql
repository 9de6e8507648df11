-- One row per field of every well-formed delivered line.
WITH cut AS (
    SELECT
        line_id,
        file_name,
        unnest(range(1, 14)) AS field_no,
        unnest(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)) AS spelling
    FROM bureau_csv_lines
    WHERE line_no > 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){13}')
), unquoted AS (
    SELECT *, if(spelling LIKE '"%', replace(spelling[2:-2], '""', '"'), spelling) AS content FROM cut
)
SELECT
    line_id,
    file_name,
    field_no,
    if(content IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, content) AS field,
    regexp_full_match(content, '[+-]?[0-9]+') AND TRY_CAST(content AS BIGINT) IS NOT NULL AS is_integer,
    field IS NULL OR regexp_full_match(content, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS is_number
FROM unquoted
