WITH baselines AS (
    SELECT today.report_end, total, builder_pubkey, sum(blocks) AS usual_blocks,
        sum(sum(n_rows)) OVER (PARTITION BY today.report_end) AS usual_total
    FROM day_totals today
    JOIN day_counts past ON past.report_end
        BETWEEN today.report_end - INTERVAL 168 HOURS AND today.report_end - INTERVAL 24 HOURS
    GROUP BY today.report_end, total, builder_pubkey
), compared AS (
    SELECT baselines.*, coalesce(blocks, 0) AS blocks
    FROM baselines LEFT JOIN day_counts USING (report_end, builder_pubkey)
    WHERE usual_blocks > 70
)
SELECT report_end, builder_pubkey, blocks, 100 * blocks / total AS share_pct,
    100 * usual_blocks / usual_total AS usual_pct,
    CASE WHEN blocks * usual_total > 3 * usual_blocks * total THEN 'spike'
         WHEN 3 * blocks * usual_total < usual_blocks * total THEN 'drop' END AS kind
FROM compared
WHERE kind IS NOT NULL
