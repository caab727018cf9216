SELECT report_end, org, blocks, total, 100 * blocks / total AS share_pct FROM day_orgs
