SELECT delivery_id, builder_pubkey, inserted_at FROM day_rows JOIN example_day USING (report_end)
