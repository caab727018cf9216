WITH marked AS (
    SELECT *, lag(report_end) OVER days IS DISTINCT FROM report_end - INTERVAL 24 HOURS AS opens
    FROM day_leaders
    WINDOW days AS (PARTITION BY builder_pubkey ORDER BY report_end)
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY builder_pubkey ORDER BY report_end) AS streak
    FROM marked
)
SELECT builder_pubkey, min(report_end) AS first_end, max(report_end) AS last_end,
    count(*) AS n_days, sum(blocks)::BIGINT AS blocks, min(place) AS best_place
FROM numbered
GROUP BY builder_pubkey, streak
