SELECT DISTINCT delivery_id, measurement_id, block_number, builder_pubkey,
    revenue - payout AS profit
FROM delivered JOIN measurements USING (block_number)
WHERE measured_at BETWEEN inserted_at AND inserted_at + INTERVAL 1 HOUR
