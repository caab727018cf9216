WITH window_rows AS (
    SELECT report_end, builder_pubkey, count(*) OVER (PARTITION BY report_end) AS total
    FROM (
        SELECT *, inserted_at::DATE + to_hours(8 + 24 * unnest(range(9))) AS report_end
        FROM delivered
    )
    WHERE inserted_at BETWEEN report_end - INTERVAL 168 HOURS AND report_end
), orgs AS (
    SELECT report_end, total, org, count(*) AS blocks
    FROM window_rows LEFT JOIN entries USING (builder_pubkey)
    WHERE builder_pubkey IS NOT NULL
    GROUP BY ALL
)
SELECT report_end,
    row_number() OVER (PARTITION BY report_end ORDER BY blocks DESC, org NULLS LAST)::INT AS place,
    org, blocks, 100 * blocks / total AS share_pct
FROM orgs
QUALIFY place <= 10
