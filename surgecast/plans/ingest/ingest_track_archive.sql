SELECT file_name, line_no, header[1] AS storm_id,
    CASE WHEN header[2] = '' THEN 'UNNAMED' ELSE header[2] END AS storm_name,
    parts[4] AS status,
    parts[1] || ' ' || repeat('0', 4 - length(parts[2])) || parts[2] AS pub_date,
    parts[5] AS lat, parts[6] AS lon, parts[7] AS wind_speed_kt, fetched_at AS ingested_at
FROM archive_line_blocks
WHERE NOT is_header AND header IS NOT NULL AND len(parts) >= 7 AND parts[7] <> '-999'
