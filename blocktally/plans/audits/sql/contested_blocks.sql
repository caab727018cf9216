WITH rivals AS (
    SELECT DISTINCT block_number, count(DISTINCT builder_pubkey) OVER block AS n_keys,
        arg_max(builder_pubkey, delivery_id) OVER block AS winner_key,
        builder_pubkey AS displaced_key
    FROM delivered
    WHERE block_number IS NOT NULL AND builder_pubkey IS NOT NULL
    WINDOW block AS (PARTITION BY block_number)
), losses AS (
    SELECT rivals.*, w.org AS winner_org, d.org AS displaced_org
    FROM rivals
    LEFT JOIN primary_orgs w ON w.builder_pubkey = winner_key
    LEFT JOIN primary_orgs d ON d.builder_pubkey = displaced_key
    WHERE winner_key != displaced_key
), pairs AS (
    SELECT winner_org AS a, displaced_org AS b, count(DISTINCT block_number) AS n
    FROM losses
    GROUP BY ALL
)
SELECT losses.*, p.n AS pair_blocks, coalesce(r.n, 0) AS reverse_blocks
FROM losses
JOIN pairs p ON p.a IS NOT DISTINCT FROM winner_org AND p.b IS NOT DISTINCT FROM displaced_org
LEFT JOIN pairs r ON r.b IS NOT DISTINCT FROM winner_org AND r.a IS NOT DISTINCT FROM displaced_org
