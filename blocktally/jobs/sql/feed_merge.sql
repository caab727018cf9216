WITH winners AS (
    SELECT * FROM feed_lines
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY line_id DESC) = 1
), earlier AS (
    SELECT DISTINCT delivery_id, builder_pubkey, inserted_at FROM delivered
)
SELECT *, 'kept' AS outcome FROM earlier ANTI JOIN winners USING (delivery_id)
UNION ALL
SELECT delivery_id, w.builder_pubkey, w.inserted_at,
    CASE WHEN e.delivery_id IS NULL THEN 'inserted'
         WHEN w.builder_pubkey IS DISTINCT FROM e.builder_pubkey
            OR w.inserted_at IS DISTINCT FROM e.inserted_at THEN 'updated'
         ELSE 'confirmed' END
FROM winners w LEFT JOIN earlier e USING (delivery_id)
