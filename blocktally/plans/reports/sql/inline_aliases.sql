WITH relabelled AS (
    SELECT builder_pubkey,
        if(description IN ('', ' ', 'others'), 'unnamed', coalesce(description, org)) AS org
    FROM entries
), orgs AS (
    SELECT report_end, org, sum(blocks)::INT AS blocks,
        ((10000 * sum(blocks) // total + 5) // 10)::BIGINT AS tenths
    FROM day_counts LEFT JOIN relabelled USING (builder_pubkey) JOIN day_totals USING (report_end)
    GROUP BY report_end, org, total
)
SELECT report_end,
    row_number() OVER (PARTITION BY report_end ORDER BY blocks DESC, org NULLS LAST)::INT AS place,
    org, blocks,
    if(tenths >= 1000, '##.#%', printf('%d.%d%%', tenths // 10, tenths % 10)) AS share
FROM orgs
QUALIFY place <= 10
