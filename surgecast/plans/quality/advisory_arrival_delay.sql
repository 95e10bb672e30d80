WITH first_seen AS (
    SELECT date_trunc('week', pub_date) AS week, min(ingested_at) AS seen_at,
        epoch(date_trunc('second', seen_at)) - epoch(pub_date) AS seconds
    FROM decoded_advisories WHERE pub_date IS NOT NULL GROUP BY storm_id, pub_date
)
SELECT week, count(*) AS advisories, count(*) FILTER (seconds > 86400) AS over_a_day_late,
    count(*) FILTER (date_trunc('week', seen_at) > week) AS after_week_end,
    avg(seconds) / 3600 AS mean_delay_hours, max(seconds) / 3600 AS max_delay_hours
FROM first_seen GROUP BY week
