WITH listed AS (
    SELECT org, row_number() OVER (ORDER BY sum(n_rows) DESC, org) AS place
    FROM example_counts JOIN primary_orgs USING (builder_pubkey)
    GROUP BY org
    QUALIFY place <= 10
), report AS (
    SELECT coalesce(place, (SELECT count(*) + 1 FROM listed))::INT AS place, listed.org,
        sum(n_rows)::BIGINT AS blocks, (SELECT sum(n_rows) FROM example_counts) AS total
    FROM example_counts LEFT JOIN primary_orgs USING (builder_pubkey) LEFT JOIN listed USING (org)
    GROUP BY listed.place, listed.org
), claims AS (
    SELECT *, 1000 - sum(1000 * blocks // total) OVER () AS missing,
        row_number() OVER (ORDER BY 1000 * blocks % total DESC, place) AS claim
    FROM report
)
SELECT place, org, blocks, (1000 * blocks // total + (claim <= missing)::INT)::INT AS share_tenths
FROM claims
