WITH threatened AS (
    SELECT DISTINCT date_trunc('week', pub_date) AS week, refinery_id, capacity_bpd
    FROM storm_refinery_distances WHERE pub_date IS NOT NULL
)
SELECT week, count(*) AS refineries_at_risk, sum(capacity_bpd) AS capacity_at_risk_bpd,
    sum(capacity_bpd) / (SELECT sum(capacity_bpd) FROM silver_refineries) AS refinery_capacity_at_risk_pct
FROM threatened GROUP BY week
