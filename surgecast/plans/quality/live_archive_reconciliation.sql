WITH live AS (
    SELECT storm_id, count(*) AS live_points FROM silver_storms WHERE pub_date IS NOT NULL GROUP BY storm_id
), archive AS (
    SELECT storm_id, count(*) AS archive_points FROM silver_storm_history WHERE pub_date IS NOT NULL GROUP BY storm_id
), shared AS (
    SELECT storm_id, count(*) AS points,
        count(*) FILTER (a.wind_speed_kt IS DISTINCT FROM b.wind_speed_kt) AS winds,
        count(*) FILTER (a.lat IS DISTINCT FROM b.lat OR a.lon IS DISTINCT FROM b.lon) AS positions,
        max(abs(a.wind_speed_kt::BIGINT - b.wind_speed_kt)) AS max_wind_gap_kt
    FROM silver_storms AS a JOIN silver_storm_history AS b USING (storm_id, pub_date)
    GROUP BY storm_id
)
SELECT storm_id, live_points, archive_points, coalesce(points, 0) AS shared_points,
    coalesce(winds, 0) AS wind_mismatches, coalesce(positions, 0) AS position_mismatches, max_wind_gap_kt
FROM live JOIN archive USING (storm_id) LEFT JOIN shared USING (storm_id)
