WITH starts AS (
    SELECT report, list(s.started_at) AS times
    FROM (SELECT DISTINCT report FROM report_runs) LEFT JOIN successful_runs s USING (report)
    GROUP BY report
), seen AS (
    SELECT report, inserted_at::DATE AS insert_date,
        [t FOR t IN times IF inserted_at BETWEEN t - INTERVAL 24 HOURS AND t] AS windows,
        len([t FOR t IN windows IF arrived_at <= t]) AS n_covering
    FROM (SELECT *, unnest((SELECT list(report) FROM starts)) AS report FROM delivered)
    JOIN starts USING (report)
    WHERE inserted_at IS NOT NULL
)
SELECT report, insert_date, count(*) AS n_rows,
    count(*) FILTER (n_covering = 0) AS missed,
    count(*) FILTER (n_covering = 1) AS covered_once,
    count(*) FILTER (n_covering > 1) AS covered_again,
    count(*) FILTER (n_covering = 0 AND len(windows) > 0) AS missed_late
FROM seen
GROUP BY ALL
