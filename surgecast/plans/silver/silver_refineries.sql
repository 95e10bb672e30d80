SELECT * FROM bronze_refineries
WHERE isfinite(capacity_bpd) AND capacity_bpd > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY refinery_id
    ORDER BY ingested_at DESC, capacity_bpd DESC, lat DESC NULLS LAST, lon DESC NULLS LAST,
        name DESC NULLS LAST, state DESC NULLS LAST, source DESC NULLS LAST
)
