SELECT builder_pubkey, count(*) AS blocks, count(DISTINCT inserted_at::DATE) AS active_days,
    avg(num_tx) AS mean_tx, avg(gas_used) AS mean_gas
FROM delivered
WHERE COLUMNS(['builder_pubkey', 'inserted_at', 'num_tx', 'gas_used']) IS NOT NULL
GROUP BY builder_pubkey HAVING blocks > 10
