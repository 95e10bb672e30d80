WITH documents AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS doc FROM signal_requests
), fields AS (
    SELECT *, unnest(range(7)) AS place, unnest([
        'max_wind_kt', 'active_storm_count', 'storm_centroid_lat', 'storm_centroid_lon',
        'price_7d_avg', 'price_pct_change', 'refinery_capacity_at_risk_pct'
    ]) AS name
    FROM documents
), numbers AS (
    SELECT *, '$.' || name AS path,
        if(place = 6 AND NOT json_exists(doc, path), 0, TRY_CAST(doc ->> path AS DOUBLE)) AS number,
        coalesce(isfinite(number) AND (place <> 1 OR number = floor(number)), false) AS good
    FROM fields
), verdicts AS (
    SELECT request_id, bool_and(good) AS valid,
        if(json_type(doc) = 'OBJECT', coalesce(string_agg(name, ',' ORDER BY place) FILTER (NOT good), ''), 'body')
            AS bad_fields,
        CASE WHEN bool_and(good) THEN list(number ORDER BY place) END AS x
    FROM numbers GROUP BY request_id, doc
)
SELECT request_id, valid, bad_fields, x[1] AS max_wind_kt, x[2] AS active_storm_count, x[3] AS storm_centroid_lat,
    x[4] AS storm_centroid_lon, x[5] AS price_7d_avg, x[6] AS price_pct_change, x[7] AS refinery_capacity_at_risk_pct
FROM verdicts
