SELECT report_end, builder_pubkey, blocks, n_rows
FROM day_counts JOIN closed_days USING (report_end)
