WITH window_rows AS (
    SELECT window_end, builder_pubkey
    FROM (
        SELECT *, date_trunc('hour', inserted_at) + to_hours(unnest(range(26))) AS window_end
        FROM delivered
    )
    WHERE inserted_at BETWEEN window_end - INTERVAL 24 HOURS AND window_end
), listed AS (
    SELECT window_end,
        row_number() OVER (
            PARTITION BY window_end ORDER BY blocks DESC, builder_pubkey, description NULLS LAST
        )::INT AS place,
        builder_pubkey, blocks, description
    FROM (
        SELECT window_end, builder_pubkey, count(builder_pubkey) AS blocks
        FROM window_rows GROUP BY ALL
    ) LEFT JOIN builders USING (builder_pubkey)
    WHERE blocks > 10
    QUALIFY place <= 20
)
SELECT * FROM listed
UNION ALL
SELECT window_end, (count(place) + 1)::INT, 'others', (total - sum(blocks))::BIGINT, 'others'
FROM (SELECT window_end, count(*) AS total FROM window_rows GROUP BY ALL)
LEFT JOIN listed USING (window_end)
GROUP BY window_end, total
