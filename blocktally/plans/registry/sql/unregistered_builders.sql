WITH spellings AS (
    SELECT builder_pubkey, if(starts_with(plain, '0x'), plain[3:], plain) AS spelling
    FROM (
        SELECT builder_pubkey, translate(
            trim(builder_pubkey, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS plain
        FROM (SELECT builder_pubkey FROM key_blocks UNION SELECT builder_pubkey FROM builders)
    )
), lookalikes AS (
    SELECT spelling, min(builder_pubkey) AS likely_key
    FROM spellings SEMI JOIN builders USING (builder_pubkey)
    GROUP BY ALL
), tags AS (
    SELECT builder_pubkey, extra_data AS usual_tag
    FROM delivered
    WHERE extra_data <> ''
    GROUP BY builder_pubkey, extra_data
    QUALIFY row_number() OVER (PARTITION BY builder_pubkey ORDER BY count(*) DESC, extra_data) = 1
), strangers AS (
    SELECT builder_pubkey, count(*) AS blocks, min(inserted_at) AS first_seen,
        max(inserted_at) AS last_seen
    FROM delivered ANTI JOIN builders USING (builder_pubkey)
    WHERE builder_pubkey IS NOT NULL
    GROUP BY ALL
)
SELECT builder_pubkey, blocks, first_seen, last_seen, usual_tag, likely_key
FROM strangers
JOIN spellings USING (builder_pubkey)
LEFT JOIN tags USING (builder_pubkey)
LEFT JOIN lookalikes USING (spelling)
