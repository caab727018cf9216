SELECT DISTINCT delivery_id, builder_pubkey, inserted_at FROM feed_lines WHERE status = 'ok'
