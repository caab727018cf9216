SELECT day_totals.report_end, past.builder_pubkey, past.blocks AS prev_blocks,
    coalesce(today.blocks, 0) AS blocks
FROM day_totals
JOIN day_counts past ON past.report_end = day_totals.report_end - INTERVAL 1 DAY
LEFT JOIN day_counts today
    ON today.report_end = day_totals.report_end
    AND today.builder_pubkey = past.builder_pubkey
WHERE past.blocks > 10 AND day_totals.report_end > (SELECT report_end FROM example_day)
