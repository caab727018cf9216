WITH orgs AS (
    SELECT report_end, sum(blocks) AS size
    FROM day_counts LEFT JOIN primary_orgs USING (builder_pubkey)
    WHERE builder_pubkey IS NOT NULL
    GROUP BY report_end, coalesce('org ' || org, 'key ' || builder_pubkey)
), ranked AS (
    SELECT *, sum(size) OVER (PARTITION BY report_end) AS total, row_number() OVER by_size AS place,
        sum(size) OVER by_size AS so_far
    FROM orgs
    WINDOW by_size AS (PARTITION BY report_end ORDER BY size DESC ROWS UNBOUNDED PRECEDING)
)
SELECT report_end, total::BIGINT AS blocks, count(*) AS n_orgs, max(size / total) AS top1,
    sum(size / total) FILTER (place <= 3) AS top3, sum((size / total) ** 2) AS hhi,
    min(place) FILTER (2 * so_far > total) AS orgs_for_majority
FROM ranked
GROUP BY report_end, total
