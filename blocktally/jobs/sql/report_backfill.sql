SELECT report, report_date, message FROM day_messages WHERE window_rows > 0
