SELECT report_end, place, org, blocks, share FROM day_shares
