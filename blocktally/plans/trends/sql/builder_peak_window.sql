WITH moments AS (
    SELECT builder_pubkey, inserted_at,
        count(*) OVER (
            PARTITION BY builder_pubkey ORDER BY inserted_at
            RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW
        ) AS past_day
    FROM delivered
    WHERE builder_pubkey IS NOT NULL AND inserted_at IS NOT NULL
)
SELECT builder_pubkey, count(*) AS blocks, max(past_day) AS peak_blocks,
    first(inserted_at ORDER BY past_day DESC, inserted_at) AS peak_end,
    min(inserted_at) FILTER (past_day > 10) AS first_qualified
FROM moments
GROUP BY builder_pubkey
