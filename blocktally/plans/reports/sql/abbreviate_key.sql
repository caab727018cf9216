SELECT builder_pubkey, builder_pubkey[:8] || '..' || builder_pubkey[-6:] AS abbreviation
FROM primary_orgs
