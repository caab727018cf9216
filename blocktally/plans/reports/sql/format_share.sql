SELECT report_end, org, blocks, total, share FROM day_org_texts
