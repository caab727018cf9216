WITH window_rows AS (
    SELECT lookback_hours, delivery_id, builder_pubkey
    FROM (SELECT report_end, unnest([1, 24, 168, 720]) AS lookback_hours FROM example_day)
    LEFT JOIN delivered ON inserted_at BETWEEN report_end - to_hours(lookback_hours) AND report_end
), listed AS (
    SELECT lookback_hours,
        row_number() OVER (
            PARTITION BY lookback_hours ORDER BY blocks DESC, builder_pubkey, description NULLS LAST
        )::INT AS place,
        builder_pubkey, blocks, description
    FROM (
        SELECT lookback_hours, builder_pubkey, count(builder_pubkey) AS blocks
        FROM window_rows GROUP BY ALL
    ) LEFT JOIN builders USING (builder_pubkey)
    WHERE blocks > 10
    QUALIFY place <= 20
)
SELECT * FROM listed
UNION ALL
SELECT lookback_hours, (count(place) + 1)::INT, 'others', (total - sum(blocks))::BIGINT, 'others'
FROM (SELECT lookback_hours, count(delivery_id) AS total FROM window_rows GROUP BY ALL)
LEFT JOIN listed USING (lookback_hours)
GROUP BY lookback_hours, total
