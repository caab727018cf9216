WITH weeks AS (
    SELECT builder_pubkey, date_trunc('week', inserted_at)::DATE AS week,
        date_trunc('week', min(inserted_at) OVER (PARTITION BY builder_pubkey))::DATE AS cohort_week
    FROM delivered
    WHERE builder_pubkey IS NOT NULL AND inserted_at IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT builder_pubkey) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT builder_pubkey) AS active_builders, count(*) AS blocks,
    count(DISTINCT builder_pubkey) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
