WITH RECURSIVE walks (description, name, passed) AS (
    SELECT DISTINCT description, description, []::TEXT[] FROM builders WHERE description <> ''
    UNION ALL
    SELECT walks.description, alias_org, list_append(passed, name)
    FROM walks JOIN aliases ON aliases.description = name
    WHERE NOT list_contains(passed, name)
), ends AS (
    SELECT description,
        if(list_contains(passed, name), list_min(passed[list_position(passed, name):]), name)
            AS final_org,
        if(list_contains(passed, name), NULL, len(passed))::INT AS hops
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY len(passed) DESC) = 1
), own AS (
    SELECT description, sum(blocks) AS blocks
    FROM entries JOIN key_blocks USING (builder_pubkey)
    GROUP BY ALL
), gathered AS (
    SELECT final_org, sum(blocks) AS org_blocks
    FROM (SELECT DISTINCT final_org, builder_pubkey FROM ends JOIN entries USING (description))
    JOIN key_blocks USING (builder_pubkey)
    GROUP BY ALL
)
SELECT description, final_org, hops, coalesce(blocks, 0)::BIGINT AS blocks,
    coalesce(org_blocks, 0)::BIGINT AS org_blocks
FROM ends LEFT JOIN own USING (description) LEFT JOIN gathered USING (final_org)
