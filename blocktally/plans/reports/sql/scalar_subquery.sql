SELECT builder_pubkey, blocks, (SELECT count(*) FROM delivered) AS total FROM key_blocks
