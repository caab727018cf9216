SELECT builder_pubkey, blocks, description FROM day_boards JOIN example_day USING (report_end)
