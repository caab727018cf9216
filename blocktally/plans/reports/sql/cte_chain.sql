SELECT builder_pubkey, count(DISTINCT date_trunc('hour', inserted_at)) AS active_hours,
    count(*) AS blocks
FROM delivered
WHERE builder_pubkey IS NOT NULL AND inserted_at IS NOT NULL
GROUP BY builder_pubkey
QUALIFY count(*) > avg(count(*)) OVER ()
