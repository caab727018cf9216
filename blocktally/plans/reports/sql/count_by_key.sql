SELECT builder_pubkey, blocks FROM key_blocks
