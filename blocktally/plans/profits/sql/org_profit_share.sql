WITH latest AS (
    SELECT * FROM measurements
    WHERE revenue IS NOT NULL AND payout IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY block_number ORDER BY measured_at DESC NULLS LAST, measurement_id DESC
    ) = 1
)
SELECT org, count(*) AS measured_blocks, sum(revenue)::BIGINT AS revenue,
    sum(payout)::BIGINT AS payout, (sum(revenue) - sum(payout))::BIGINT AS profit,
    count(*) FILTER (payout > revenue) AS loss_blocks,
    100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_pct
FROM latest JOIN block_owners USING (block_number) LEFT JOIN primary_orgs USING (builder_pubkey)
GROUP BY org
