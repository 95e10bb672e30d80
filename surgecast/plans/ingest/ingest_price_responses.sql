WITH lists AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.response.data') AS data
    FROM price_responses JOIN price_series USING (series)
), entries AS (
    SELECT * EXCLUDE (body, data), unnest(json_extract(data, '$[*]')) AS entry
    FROM lists WHERE json_type(data) = 'ARRAY'
), numbers AS (
    SELECT *, TRY_CAST(entry ->> '$.value' AS DOUBLE) AS number
    FROM entries WHERE (entry ->> '$.value') IS NOT NULL
)
SELECT response_id, entry ->> '$.period' AS period, series, region, grade,
    CASE WHEN isfinite(number) THEN number END AS price_usd, source_url, fetched_at AS ingested_at
FROM numbers
