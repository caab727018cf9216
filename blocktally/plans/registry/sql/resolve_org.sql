SELECT builder_pubkey, description, org,
    CASE WHEN alias_org IS NOT NULL THEN 'alias'
         WHEN description <> '' THEN 'description'
         ELSE 'key' END AS label_source
FROM entries
