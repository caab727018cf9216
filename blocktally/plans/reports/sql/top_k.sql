SELECT report_end, builder_pubkey, blocks, place FROM day_leaders
