SELECT report, report_date, window_rows, message
FROM day_messages JOIN closed_days USING (report_end)
