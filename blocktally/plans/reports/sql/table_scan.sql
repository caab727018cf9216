SELECT delivery_id, builder_pubkey, inserted_at, arrived_at,
    block_number, num_tx, gas_used, extra_data
FROM delivered
