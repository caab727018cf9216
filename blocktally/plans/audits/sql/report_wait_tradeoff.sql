WITH counts AS (
    SELECT wait_hours, report_end, builder_pubkey, count(*) AS n_rows,
        count(*) FILTER (arrived_at <= report_end + to_hours(wait_hours)) AS rows_seen
    FROM (SELECT *, unnest([0, 1, 6, 24, 48, 96]) AS wait_hours FROM day_rows)
    GROUP BY wait_hours, report_end, builder_pubkey
), seen AS (
    SELECT wait_hours, report_end, builder_pubkey,
        row_number() OVER (
            PARTITION BY wait_hours, report_end ORDER BY rows_seen DESC, builder_pubkey
        ) AS place_seen
    FROM counts
    WHERE builder_pubkey IS NOT NULL AND rows_seen > 10
    QUALIFY place_seen <= 20
)
SELECT wait_hours,
    sum(n_rows - rows_seen)::BIGINT AS missing_rows,
    100 * sum(n_rows - rows_seen) / sum(n_rows) AS missing_pct,
    count(DISTINCT report_end) FILTER (coalesce(place_seen, place) > 0 AND rows_seen < n_rows)
        AS days_miscounted,
    count(DISTINCT report_end) FILTER (place_seen IS DISTINCT FROM place) AS days_misranked
FROM counts
LEFT JOIN seen USING (wait_hours, report_end, builder_pubkey)
LEFT JOIN day_leaders USING (report_end, builder_pubkey)
GROUP BY wait_hours
