SELECT report_end,
    count(*) AS total,
    count(*) - count(DISTINCT delivery_id) AS repeated_rows,
    count(*) - count(builder_pubkey) AS null_key_rows,
    count(builder_pubkey) - count(n_entries) AS unregistered_rows,
    count(n_entries) AS registered_rows,
    coalesce(sum(n_entries - 1), 0)::BIGINT AS overcounted_blocks,
    count(*) FILTER (blocks <= 10) AS small_builder_rows
FROM day_rows
LEFT JOIN day_counts USING (report_end, builder_pubkey)
LEFT JOIN (SELECT builder_pubkey, count(*) AS n_entries FROM entries GROUP BY ALL)
    USING (builder_pubkey)
GROUP BY report_end
