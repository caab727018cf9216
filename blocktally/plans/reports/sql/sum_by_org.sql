SELECT report_end, org, blocks FROM day_orgs
