SELECT builder_pubkey, blocks FROM key_blocks WHERE blocks > 0
