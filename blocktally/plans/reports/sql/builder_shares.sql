WITH sized AS (
    SELECT *, (10000 * blocks // total + 5) // 10 AS tenths
    FROM (SELECT *, sum(n_rows) OVER ()::BIGINT AS total FROM example_counts)
)
SELECT builder_pubkey, blocks, total,
    100 * blocks / total AS share_pct,
    if(tenths >= 1000, '##.#%', printf('%d.%d%%', tenths // 10, tenths % 10)) AS share,
    rank() OVER (ORDER BY blocks DESC) AS blocks_rank,
    100 * sum(blocks) OVER (ORDER BY blocks DESC) / total AS cumulative_pct
FROM sized
