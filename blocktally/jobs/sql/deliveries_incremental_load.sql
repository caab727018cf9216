SELECT
    CASE WHEN arrived_at < TIMESTAMP '2024-01-11 08:00' THEN 1
         WHEN arrived_at < TIMESTAMP '2024-01-21 08:00' THEN 2
         ELSE 3 END AS load_no,
    inserted_at::DATE AS insert_date,
    count(DISTINCT delivery_id) AS n_rows,
    count(DISTINCT builder_pubkey) AS n_builders,
    max(arrived_at) AS last_arrival
FROM delivered
GROUP BY ALL
