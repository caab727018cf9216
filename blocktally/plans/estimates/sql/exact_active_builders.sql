SELECT report_end, sum(blocks)::BIGINT AS blocks, count(*) AS builders_day,
    (SELECT count(DISTINCT builder_pubkey) FROM delivered
     WHERE inserted_at BETWEEN report_end - INTERVAL 7 DAYS AND report_end
    ) AS builders_week,
    (SELECT count(DISTINCT builder_pubkey) FROM delivered
     WHERE inserted_at <= report_end) AS builders_ever
FROM day_counts WHERE builder_pubkey IS NOT NULL GROUP BY report_end
