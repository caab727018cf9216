SELECT report, report_date, message FROM day_messages JOIN example_day USING (report_end)
