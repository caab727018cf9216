SELECT builder_pubkey, if(count(DISTINCT alias_org) = 1, min(alias_org), NULL) AS known_org,
    builder_pubkey[-1] IN ('0', '1', '2', '3') AS held_out
FROM key_blocks LEFT JOIN entries USING (builder_pubkey)
WHERE blocks > 0 GROUP BY builder_pubkey
