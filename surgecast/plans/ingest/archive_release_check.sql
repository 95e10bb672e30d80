WITH found AS (
    SELECT *, regexp_extract_all(html, 'href="(besttrack-1851-\d{4}-\d+\.txt)"', 1) AS files FROM archive_listings
), compared AS (
    SELECT listing_id, page_url, coalesce(len(files), 0)::INT AS links, page_url || list_max(files) AS latest_url,
        lag(page_url || list_max(files) IGNORE NULLS)
            OVER (PARTITION BY page_url ORDER BY fetched_at, listing_id) AS previous_url
    FROM found
)
SELECT *, latest_url IS NOT NULL AND latest_url IS DISTINCT FROM previous_url AS changed FROM compared
