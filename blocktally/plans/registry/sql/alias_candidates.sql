WITH descriptions AS (
    SELECT description, alias_org, lower(regexp_extract(description, '[A-Za-z]+')) AS stem,
        count(*) AS n_keys
    FROM entries
    GROUP BY ALL
)
SELECT description, stem,
    first_value(coalesce(alias_org, description))
        OVER (PARTITION BY stem ORDER BY n_keys DESC, description) AS suggested_org,
    n_keys
FROM descriptions
WHERE length(stem) >= 3
QUALIFY alias_org IS NULL AND description <> suggested_org
