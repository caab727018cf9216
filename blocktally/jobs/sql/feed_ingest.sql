SELECT line_id, status, delivery_id, builder_pubkey, inserted_at FROM feed_lines
