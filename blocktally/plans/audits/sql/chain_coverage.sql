SELECT block_date, count(*) AS delivered_blocks, sum(gap)::BIGINT AS missed_blocks,
    max(gap) AS longest_gap, 100 * count(*) / (count(*) + sum(gap)) AS relay_pct
FROM (
    SELECT min(inserted_at)::DATE AS block_date,
        coalesce(block_number - lag(block_number) OVER (ORDER BY block_number) - 1, 0) AS gap
    FROM delivered
    WHERE block_number IS NOT NULL
    GROUP BY block_number
)
GROUP BY block_date
