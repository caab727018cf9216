WITH repeated AS (
    SELECT builder_pubkey, count(*) AS n_rows FROM builders GROUP BY ALL HAVING n_rows > 1
), variety AS (
    SELECT builder_pubkey, count(*) AS n_descriptions, count(DISTINCT org) AS n_orgs
    FROM entries GROUP BY ALL
)
SELECT builder_pubkey, n_rows, n_descriptions, n_orgs,
    if(n_descriptions = 1, 'repeated', if(n_orgs = 1, 'same_org', 'several_orgs')) AS kind,
    coalesce(blocks, 0) AS blocks,
    coalesce(blocks * (n_descriptions - 1), 0) AS overcounted_blocks
FROM repeated JOIN variety USING (builder_pubkey) LEFT JOIN key_blocks USING (builder_pubkey)
