WITH edits AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY builder_pubkey ORDER BY changed_at, change_id)
        AS valid_to
    FROM valid_changes
)
SELECT builder_pubkey, change_id, description, changed_at AS valid_from, valid_to
FROM edits
WHERE change_type = 'upsert' AND valid_to IS DISTINCT FROM changed_at
UNION ALL
SELECT builder_pubkey, NULL, description, NULL,
    (SELECT min(changed_at) FROM valid_changes c WHERE c.builder_pubkey = entries.builder_pubkey)
FROM entries
