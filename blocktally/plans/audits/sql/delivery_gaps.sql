SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT lag(inserted_at) OVER (ORDER BY inserted_at) AS gap_start, inserted_at AS gap_end
    FROM delivered
    WHERE inserted_at IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 30 MINUTES
