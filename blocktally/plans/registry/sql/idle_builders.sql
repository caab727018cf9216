WITH past_week AS (
    SELECT builder_pubkey FROM delivered
    WHERE inserted_at BETWEEN TIMESTAMP '2024-01-14 08:00' AND TIMESTAMP '2024-01-21 08:00'
), earlier AS (
    SELECT builder_pubkey, inserted_at FROM delivered
    WHERE inserted_at < TIMESTAMP '2024-01-14 08:00'
)
SELECT builder_pubkey, count(inserted_at) AS blocks_before, max(inserted_at) AS last_seen,
    day(TIMESTAMP '2024-01-21 08:00' - max(inserted_at))::INT AS idle_days
FROM primary_orgs
ANTI JOIN past_week USING (builder_pubkey)
LEFT JOIN earlier USING (builder_pubkey)
GROUP BY builder_pubkey
