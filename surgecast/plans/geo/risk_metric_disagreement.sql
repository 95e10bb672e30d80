WITH globe AS (
    SELECT DISTINCT storm_id, refinery_id, capacity_bpd
    FROM silver_storms JOIN position_distances USING (lat, lon) WHERE distance_km <= 250
)
SELECT storm_id, count(nearest_m) AS map_sites, count(capacity_bpd) AS globe_sites,
    count(*) FILTER (nearest_m IS NULL) AS missed_sites,
    coalesce(sum(capacity_bpd) FILTER (nearest_m IS NULL), 0) AS missed_capacity_bpd
FROM globe FULL JOIN refineries_at_risk USING (storm_id, refinery_id)
GROUP BY ALL
