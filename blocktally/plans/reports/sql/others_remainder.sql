SELECT day_remainders.* FROM day_remainders JOIN day_totals USING (report_end)
