SELECT page_url, listing_id,
    list_max(regexp_extract_all(html, 'href="(besttrack-1851-[0-9]{4}-[0-9]+\.txt)"', 1)) AS latest_file, file_in_use,
    CASE WHEN latest_file IS NULL THEN 'no_file' WHEN latest_file = file_in_use THEN 'current'
        WHEN file_in_use IS NULL OR latest_file > file_in_use THEN 'newer' ELSE 'older' END AS status,
    CASE WHEN status IN ('newer', 'older') THEN page_url || latest_file END AS update_url
FROM (
    SELECT *, (SELECT file_name FROM archive_lines ORDER BY fetched_at DESC, file_name DESC LIMIT 1) AS file_in_use
    FROM archive_listings
    QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, listing_id DESC) = 1
)
