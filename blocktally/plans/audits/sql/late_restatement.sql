WITH counts AS (
    SELECT report_end, builder_pubkey, count(*) FILTER (arrived_at <= report_end) AS blocks_seen,
        count(*) AS blocks
    FROM day_rows
    WHERE builder_pubkey IS NOT NULL
    GROUP BY ALL
), seen AS (
    SELECT report_end, builder_pubkey,
        row_number() OVER (PARTITION BY report_end ORDER BY blocks_seen DESC, builder_pubkey)::INT
            AS place_seen
    FROM counts
    WHERE blocks_seen > 10
    QUALIFY place_seen <= 20
)
SELECT counts.*, place_seen, place
FROM counts
LEFT JOIN seen USING (report_end, builder_pubkey)
LEFT JOIN day_leaders USING (report_end, builder_pubkey)
WHERE coalesce(place_seen, place) IS NOT NULL
    AND (blocks_seen <> counts.blocks OR place_seen IS DISTINCT FROM place)
