SELECT builder_pubkey, report_end, blocks, org
FROM day_counts LEFT JOIN entries USING (builder_pubkey)
