SELECT report, report_date, window_rows, message FROM day_messages WHERE window_rows > 0
