WITH RECURSIVE names AS (
    SELECT DISTINCT builder_pubkey,
        CASE WHEN trim(description, ' ') <> '' AND description <> 'others'
            THEN coalesce(alias_org, description) END AS name
    FROM (
        SELECT builder_pubkey, description FROM builders
        UNION ALL
        SELECT builder_pubkey, description FROM builder_changes WHERE change_type = 'upsert'
    ) LEFT JOIN aliases USING (description)
    WHERE builder_pubkey IS NOT NULL
), links AS (
    SELECT DISTINCT one.name, other.name AS other
    FROM names one JOIN names other USING (builder_pubkey)
    WHERE one.name <> other.name
), reached (name, origin) AS (
    SELECT name, min(builder_pubkey) FROM names WHERE name IS NOT NULL GROUP BY name
    UNION
    SELECT other, origin FROM reached JOIN links USING (name)
), members AS (
    SELECT builder_pubkey, coalesce(min(origin), builder_pubkey) AS cluster_key
    FROM names
    LEFT JOIN (SELECT name, min(origin) AS origin FROM reached GROUP BY name) USING (name)
    GROUP BY builder_pubkey
)
SELECT builder_pubkey, cluster_key, count(*) OVER cluster AS n_keys,
    coalesce(sum(blocks) OVER cluster, 0)::BIGINT AS cluster_blocks
FROM members LEFT JOIN key_blocks USING (builder_pubkey)
WINDOW cluster AS (PARTITION BY cluster_key)
