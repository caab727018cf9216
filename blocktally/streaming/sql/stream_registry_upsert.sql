SELECT builder_pubkey, change_id, changed_at, change_type = 'delete' AS deleted,
    if(change_type = 'upsert', description, NULL) AS description
FROM valid_changes
QUALIFY row_number() OVER (PARTITION BY builder_pubkey ORDER BY changed_at DESC, change_id DESC) = 1
