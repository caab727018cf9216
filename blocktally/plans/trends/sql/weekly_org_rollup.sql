SELECT ['week_org', 'week', 'org', 'total'][grouping(week_start, org) + 1] AS grain,
    week_start, org, count(*) AS blocks, count(DISTINCT builder_pubkey) AS n_builders,
    count(DISTINCT inserted_at::DATE) AS n_days
FROM (SELECT *, date_trunc('week', inserted_at)::DATE AS week_start FROM delivered)
LEFT JOIN primary_orgs USING (builder_pubkey)
WHERE builder_pubkey IS NOT NULL AND inserted_at IS NOT NULL
GROUP BY CUBE (week_start, org)
