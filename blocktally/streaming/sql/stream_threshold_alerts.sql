SELECT report_end, builder_pubkey, inserted_at AS qualified_at, org IS NOT NULL AS registered
FROM day_rows LEFT JOIN primary_orgs USING (builder_pubkey)
WHERE builder_pubkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_end, builder_pubkey ORDER BY inserted_at) = 11
