SELECT builder_pubkey, report_end, blocks, description, count(*) AS n_places
FROM day_counts LEFT JOIN builders USING (builder_pubkey)
WHERE blocks > 10
GROUP BY ALL
