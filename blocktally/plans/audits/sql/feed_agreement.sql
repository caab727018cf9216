WITH notices AS (
    SELECT * FROM feed_lines
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY line_id DESC) = 1
), compared AS (
    SELECT coalesce(r.inserted_at, f.inserted_at)::DATE AS insert_date,
        r.delivery_id IS NOT NULL AS in_relay, f.delivery_id IS NOT NULL AS in_feed,
        in_relay AND in_feed AND r.builder_pubkey IS DISTINCT FROM f.builder_pubkey AS other_key,
        in_relay AND in_feed AND r.inserted_at IS DISTINCT FROM f.inserted_at AS other_time
    FROM (SELECT DISTINCT delivery_id, builder_pubkey, inserted_at FROM delivered) r
    FULL JOIN notices f ON r.delivery_id = f.delivery_id
)
SELECT insert_date, count(*) FILTER (NOT in_feed) AS relay_only,
    count(*) FILTER (NOT in_relay) AS feed_only,
    count(*) FILTER (in_relay AND in_feed AND NOT other_key AND NOT other_time) AS agreeing,
    count(*) FILTER (other_key OR other_time) AS differing,
    count(*) FILTER (other_key) AS key_differs, count(*) FILTER (other_time) AS time_differs
FROM compared
GROUP BY insert_date
