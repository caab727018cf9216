WITH listed AS (
    SELECT builder_pubkey, blocks, description
    FROM key_blocks LEFT JOIN builders USING (builder_pubkey)
    WHERE blocks > 10
    QUALIFY row_number() OVER (ORDER BY blocks DESC, builder_pubkey, description NULLS LAST) <= 20
)
SELECT * FROM listed
UNION ALL
SELECT 'others', ((SELECT count(*) FROM delivered) - sum(blocks))::BIGINT, 'others' FROM listed
