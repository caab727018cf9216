SELECT description, builder_pubkey, alias_org FROM builders LEFT JOIN aliases USING (description)
