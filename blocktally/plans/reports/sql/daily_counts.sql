SELECT report_end, builder_pubkey, blocks, n_rows FROM day_counts
