SELECT org, count(*) / 10 AS expected_blocks
FROM delivered LEFT JOIN primary_orgs USING (builder_pubkey)
GROUP BY org
