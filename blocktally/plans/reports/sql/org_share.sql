SELECT org, blocks, share FROM day_shares JOIN example_day USING (report_end)
