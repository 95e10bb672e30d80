WITH hits AS (
    SELECT storm_id, date_trunc('week', min(pub_date)) AS hit_week FROM storm_refinery_distances GROUP BY storm_id
), ratios AS (
    SELECT storm_id, grade, hit_week, region,
        max(price_usd) FILTER (week >= hit_week) / max(price_usd) FILTER (week < hit_week) AS ratio
    FROM hits JOIN price_trend_features ON week BETWEEN hit_week - INTERVAL 7 DAYS AND hit_week + INTERVAL 21 DAYS
    GROUP BY ALL
)
SELECT storm_id, grade, hit_week, count(*) AS regions, avg(ratio) AS mean_peak_ratio, max(ratio) AS max_peak_ratio
FROM ratios WHERE ratio IS NOT NULL GROUP BY ALL
