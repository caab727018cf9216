SELECT builder_pubkey, description, changed_at
FROM valid_changes
QUALIFY change_type = 'upsert'
    AND row_number() OVER (PARTITION BY builder_pubkey ORDER BY changed_at DESC, change_id DESC) = 1
UNION ALL
SELECT builder_pubkey, description, NULL FROM entries ANTI JOIN valid_changes USING (builder_pubkey)
