WITH edited AS (
    SELECT report_end, c.builder_pubkey, change_type, description
    FROM day_counts d
    JOIN valid_changes c ON c.builder_pubkey = d.builder_pubkey AND changed_at <= report_end
    QUALIFY row_number() OVER (
        PARTITION BY report_end, c.builder_pubkey ORDER BY changed_at DESC, change_id DESC
    ) = 1
), orgs_then AS (
    SELECT report_end, builder_pubkey,
        coalesce(
            alias_org, nullif(description, ''), builder_pubkey[:8] || '..' || builder_pubkey[-6:]
        ) AS org
    FROM edited LEFT JOIN aliases USING (description)
    WHERE change_type = 'upsert'
    UNION ALL
    SELECT report_end, builder_pubkey, org
    FROM day_counts
    JOIN entries USING (builder_pubkey)
    ANTI JOIN edited USING (report_end, builder_pubkey)
)
SELECT report_end, org, sum(blocks)::BIGINT AS blocks
FROM day_counts LEFT JOIN orgs_then USING (report_end, builder_pubkey)
WHERE builder_pubkey IS NOT NULL
GROUP BY ALL
