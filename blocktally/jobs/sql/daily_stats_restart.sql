SELECT report, report_date, window_rows, message
FROM day_messages
WHERE report_date IN ('2024-01-10', '2024-01-13', '2024-01-16', '2024-01-21')
