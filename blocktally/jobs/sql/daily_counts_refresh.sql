SELECT *, if(rows_before = 0, 'inserted', if(n_rows > rows_before, 'updated', 'kept')) AS outcome
FROM (
    SELECT report_end, builder_pubkey,
        count(*) FILTER (arrived_at <= TIMESTAMP '2024-01-21 08:00') AS rows_before,
        count(*) AS n_rows
    FROM day_rows
    GROUP BY ALL
)
