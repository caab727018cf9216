WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY org ORDER BY blocks DESC, builder_pubkey) AS rank
    FROM example_counts LEFT JOIN memberships USING (builder_pubkey)
    WHERE builder_pubkey IS NOT NULL
), places AS (
    SELECT org, least(rank, 4)::INT AS place, if(rank < 4, builder_pubkey, NULL) AS builder_pubkey,
        count(*) AS n_keys, sum(blocks)::BIGINT AS blocks
    FROM ranked
    GROUP BY ALL
)
SELECT *, 100 * blocks / sum(blocks) OVER (PARTITION BY org) AS share_pct FROM places
