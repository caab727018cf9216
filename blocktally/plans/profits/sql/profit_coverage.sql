WITH relayed AS (
    SELECT block_number, min(inserted_at) AS inserted_at, count(*) AS n
    FROM delivered GROUP BY ALL
), measured AS (
    SELECT block_number, min(measured_at) AS measured_at, count(*) AS n
    FROM measurements GROUP BY ALL
)
SELECT coalesce(inserted_at, measured_at)::DATE AS block_date,
    count(relayed.n + measured.n) AS measured_blocks,
    count(*) - count(measured.n) AS unmeasured_blocks,
    count(*) - count(relayed.n) AS undelivered_blocks,
    count(*) FILTER (measured.n > 1) AS remeasured_blocks
FROM relayed FULL JOIN measured USING (block_number)
WHERE block_number IS NOT NULL
GROUP BY block_date
