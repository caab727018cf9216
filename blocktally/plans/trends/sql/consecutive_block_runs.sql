SELECT min(block_number) AS first_block, max(block_number) AS last_block, builder_pubkey,
    count(*) AS run_length
FROM (
    SELECT *,
        block_number::HUGEINT
            - row_number() OVER (PARTITION BY builder_pubkey ORDER BY block_number) AS run
    FROM block_owners
    WHERE builder_pubkey IS NOT NULL
)
GROUP BY builder_pubkey, run
HAVING count(*) >= 2
