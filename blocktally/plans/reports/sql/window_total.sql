SELECT report_end, total FROM day_totals
