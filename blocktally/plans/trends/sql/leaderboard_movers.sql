WITH yesterday AS (
    SELECT report_end + INTERVAL 24 HOURS AS report_end, builder_pubkey, place AS prev_place,
        day_counts.blocks AS prev_blocks
    FROM day_counts LEFT JOIN day_leaders USING (report_end, builder_pubkey)
), today AS (
    SELECT report_end, builder_pubkey, place, day_counts.blocks
    FROM day_counts LEFT JOIN day_leaders USING (report_end, builder_pubkey)
)
SELECT report_end, builder_pubkey, place, prev_place, coalesce(blocks, 0) AS blocks,
    coalesce(prev_blocks, 0) AS prev_blocks,
    coalesce(['up', 'same', 'down'][sign(place - prev_place) + 2], if(place > 0, 'entered', 'left'))
        AS movement
FROM today FULL JOIN yesterday USING (report_end, builder_pubkey)
WHERE coalesce(place, prev_place) IS NOT NULL AND report_end IN (SELECT report_end FROM day_totals)
