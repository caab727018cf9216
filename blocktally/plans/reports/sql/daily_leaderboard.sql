SELECT day_boards.* FROM day_boards JOIN day_totals USING (report_end)
