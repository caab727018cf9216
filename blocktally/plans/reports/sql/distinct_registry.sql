SELECT builder_pubkey, description FROM entries
