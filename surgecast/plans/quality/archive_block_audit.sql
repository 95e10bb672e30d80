SELECT file_name, header_line, header[1] AS storm_id,
    TRY_CAST(regexp_extract(header[3], '^[+-]?\d+$') AS INT) AS declared_lines,
    count(*) FILTER (NOT is_header AND len(parts) >= 7) AS track_lines,
    count(*) FILTER (NOT is_header AND parts[7] = '-999') AS missing_wind_lines,
    count(*) FILTER (NOT is_header AND len(parts) < 7) AS short_lines,
    coalesce(declared_lines = track_lines, false) AS complete
FROM archive_line_blocks
WHERE parts <> ['']
GROUP BY file_name, header_line, header
