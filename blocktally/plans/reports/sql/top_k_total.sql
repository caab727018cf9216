SELECT report_end, total, sum(blocks)::BIGINT AS listed_blocks
FROM day_totals LEFT JOIN day_listed USING (report_end)
GROUP BY ALL
