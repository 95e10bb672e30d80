SELECT * EXCLUDE (raw_lat, raw_lon, raw_wind)
FROM decoded_advisories
QUALIFY 1 = row_number() OVER (
    PARTITION BY storm_id, pub_date
    ORDER BY ingested_at DESC, raw_wind DESC NULLS LAST, raw_lat DESC NULLS LAST, raw_lon DESC NULLS LAST,
        status DESC NULLS LAST, storm_name DESC NULLS LAST
)
