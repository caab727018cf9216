WITH descriptions AS (
    SELECT description, alias_org, lower(regexp_extract(description, '[A-Za-z]+')) AS stem,
        count(*) AS n_keys, coalesce(sum(blocks), 0) AS blocks
    FROM entries LEFT JOIN key_blocks USING (builder_pubkey)
    GROUP BY ALL
), suggestions AS (
    SELECT *, first_value(coalesce(alias_org, description))
        OVER (PARTITION BY stem ORDER BY n_keys DESC, description) AS suggested_org
    FROM descriptions
    WHERE length(stem) >= 3
)
SELECT suggested_org, count(*) AS n_descriptions, sum(blocks)::BIGINT AS blocks_gained,
    100 * sum(blocks) / (SELECT nullif(count(*), 0) FROM delivered) AS gained_pct
FROM suggestions
WHERE alias_org IS NULL AND description <> suggested_org
GROUP BY suggested_org
