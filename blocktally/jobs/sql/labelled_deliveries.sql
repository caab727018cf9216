SELECT DISTINCT delivery_id, builder_pubkey, inserted_at, inserted_at::DATE AS insert_date, org,
    coalesce(n_orgs, 0) AS n_orgs
FROM delivered
LEFT JOIN (SELECT builder_pubkey, min(org) AS org, count(*) AS n_orgs FROM memberships GROUP BY ALL)
    USING (builder_pubkey)
