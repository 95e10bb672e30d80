-- Every archive line with its stripped parts and the nearest header at or above it.
WITH split AS (
    SELECT *, [regexp_replace(part, '^\s+|\s+$', '', 'g') FOR part IN string_split(line_text, ',')] AS parts
    FROM archive_lines
), marked AS (
    SELECT *, len(parts) >= 3 AND left(parts[1], 2) IN ('AL', 'EP', 'CP') AS is_header FROM split
)
SELECT *,
    last_value(CASE WHEN is_header THEN line_no END IGNORE NULLS) OVER above AS header_line,
    last_value(CASE WHEN is_header THEN parts END IGNORE NULLS) OVER above AS header
FROM marked
WINDOW above AS (PARTITION BY file_name ORDER BY line_no)
