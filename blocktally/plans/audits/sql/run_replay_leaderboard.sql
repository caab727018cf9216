WITH runs AS (
    SELECT * FROM successful_runs WHERE report = 'builder_leaderboard'
), window_rows AS (
    SELECT run_id, delivery_id, builder_pubkey
    FROM runs LEFT JOIN delivered
        ON inserted_at BETWEEN started_at - INTERVAL 24 HOURS AND started_at
        AND arrived_at <= started_at
), listed AS (
    SELECT run_id,
        row_number() OVER (
            PARTITION BY run_id ORDER BY blocks DESC, builder_pubkey, description NULLS LAST
        )::INT AS place,
        builder_pubkey, blocks, description
    FROM (
        SELECT run_id, builder_pubkey, count(builder_pubkey) AS blocks FROM window_rows GROUP BY ALL
    ) LEFT JOIN builders USING (builder_pubkey)
    WHERE blocks > 10
    QUALIFY place <= 20
)
SELECT * FROM listed
UNION ALL
SELECT run_id, (count(place) + 1)::INT, 'others', (total - sum(blocks))::BIGINT, 'others'
FROM (SELECT run_id, count(delivery_id) AS total FROM window_rows GROUP BY ALL)
LEFT JOIN listed USING (run_id)
GROUP BY run_id, total
