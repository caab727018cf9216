WITH versions AS (
    SELECT report_end, nullif(regexp_extract(extra_data, '^[^/]*'), '') AS software,
        nullif(regexp_extract(extra_data, '(?s)/(.*)', 1), '') AS version, count(*) AS blocks
    FROM day_rows
    GROUP BY ALL
)
SELECT report_end, software, version, blocks,
    if(tenths >= 1000, '##.#%', printf('%d.%d%%', tenths // 10, tenths % 10)) AS share,
    100 * blocks / sum(blocks) OVER (PARTITION BY report_end, software) AS rollout_pct
FROM (
    SELECT *, (10000 * blocks // total + 5) // 10 AS tenths
    FROM versions JOIN day_totals USING (report_end)
)
