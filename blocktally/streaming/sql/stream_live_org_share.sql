WITH timed AS (
    SELECT *,
        date_trunc('hour', max(inserted_at) OVER () - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR
            AS window_end
    FROM delivered
), window_rows AS (
    SELECT * FROM timed WHERE inserted_at BETWEEN window_end - INTERVAL 24 HOURS AND window_end
)
SELECT window_end, org, count(*) AS blocks,
    100 * count(*) / (SELECT count(*) FROM window_rows) AS share_pct
FROM window_rows LEFT JOIN entries USING (builder_pubkey)
WHERE builder_pubkey IS NOT NULL
GROUP BY window_end, org
ORDER BY blocks DESC, org NULLS LAST
LIMIT 10
