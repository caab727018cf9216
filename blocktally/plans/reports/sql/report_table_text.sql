SELECT report_end, table_text
FROM day_tables JOIN day_totals USING (report_end)
WHERE report = 'builder_leaderboard'
