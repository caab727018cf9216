SELECT report_end, builder_pubkey, blocks FROM day_counts WHERE blocks > 10
