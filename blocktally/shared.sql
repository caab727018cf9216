-- Definitions that the specifications in the `sql` folders share. All times are plain UTC.
WITH
delivered AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(inserted_at)) AS inserted_at,
        make_timestamp(epoch_us(arrived_at)) AS arrived_at
    )
    FROM deliveries
),
measurements AS (
    SELECT * REPLACE (make_timestamp(epoch_us(measured_at)) AS measured_at) FROM block_profits
),
successful_runs AS (
    SELECT run_id, report, make_timestamp(epoch_us(started_at)) AS started_at
    FROM report_runs
    WHERE outcome = 'success' AND started_at IS NOT NULL
),
valid_changes AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(changed_at)) AS changed_at)
    FROM builder_changes
    WHERE builder_pubkey IS NOT NULL AND changed_at IS NOT NULL
        AND change_type IN ('upsert', 'delete')
),

-- The registry: a row per description, per organisation and per key.
entries AS (
    SELECT DISTINCT
        builder_pubkey,
        description,
        alias_org,
        coalesce(
            alias_org,
            nullif(description, ''),
            left(builder_pubkey, 8) || '..' || right(builder_pubkey, 6)
        ) AS org
    FROM builders LEFT JOIN aliases USING (description)
    WHERE builder_pubkey IS NOT NULL
),
memberships AS (SELECT DISTINCT builder_pubkey, org FROM entries),
primary_orgs AS (SELECT builder_pubkey, min(org) AS org FROM entries GROUP BY ALL),

-- Counts over all time, per report day, and for the day that the ready-made queries look at.
key_blocks AS (SELECT builder_pubkey, count(builder_pubkey) AS blocks FROM delivered GROUP BY ALL),
block_owners AS (
    SELECT block_number, builder_pubkey
    FROM delivered
    WHERE block_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY delivery_id DESC) = 1
),
day_rows AS (
    SELECT *
    FROM (SELECT *, inserted_at::DATE + to_hours(unnest([8, 32])) AS report_end FROM delivered)
    WHERE inserted_at BETWEEN report_end - INTERVAL 24 HOURS AND report_end
),
day_counts AS (
    SELECT report_end, builder_pubkey, count(builder_pubkey) AS blocks, count(*) AS n_rows
    FROM day_rows
    GROUP BY ALL
),
day_totals AS (SELECT report_end, count(*) AS total FROM day_rows GROUP BY ALL),
closed_days AS (
    SELECT report_end
    FROM day_totals
    WHERE report_end + INTERVAL 1 HOUR <= (SELECT max(inserted_at) FROM delivered)
),
example_day AS (SELECT TIMESTAMP '2024-01-21 08:00' AS report_end),
example_counts AS (
    SELECT builder_pubkey, blocks, n_rows FROM day_counts JOIN example_day USING (report_end)
),

-- The two reports, for the days with rows and for those that the example jobs publish regardless.
report_days AS (
    SELECT report_end, coalesce(total, 0) AS total
    FROM day_totals
    FULL JOIN (SELECT make_timestamp(2024, 1, unnest([10, 13, 16, 21]), 8, 0, 0) AS report_end)
        USING (report_end)
),
day_leaders AS (
    SELECT report_end, builder_pubkey, blocks,
        row_number() OVER (
            PARTITION BY report_end ORDER BY blocks DESC, builder_pubkey
        )::INT AS place
    FROM day_counts
    WHERE blocks > 10
    QUALIFY place <= 20
),
day_listed AS (
    SELECT report_end,
        row_number() OVER (
            PARTITION BY report_end ORDER BY blocks DESC, builder_pubkey, description NULLS LAST
        )::INT AS place,
        builder_pubkey, blocks, description
    FROM day_counts LEFT JOIN builders USING (builder_pubkey)
    WHERE blocks > 10
    QUALIFY place <= 20
),
day_remainders AS (
    SELECT report_end, (count(place) + 1)::INT AS place, 'others' AS builder_pubkey,
        (total - sum(blocks))::BIGINT AS blocks, 'others' AS description
    FROM report_days LEFT JOIN day_listed USING (report_end)
    GROUP BY report_end, total
),
day_boards AS (SELECT * FROM day_listed UNION ALL SELECT * FROM day_remainders),
day_orgs AS (
    SELECT report_end, org, sum(blocks)::BIGINT AS blocks, total
    FROM day_counts LEFT JOIN entries USING (builder_pubkey) JOIN day_totals USING (report_end)
    GROUP BY ALL
),
day_org_texts AS (
    SELECT * EXCLUDE (tenths),
        if(tenths >= 1000, '##.#%', printf('%d.%d%%', tenths // 10, tenths % 10)) AS share
    FROM (SELECT *, (10000 * blocks // total + 5) // 10 AS tenths FROM day_orgs)
),
day_shares AS (
    SELECT report_end,
        row_number() OVER (
            PARTITION BY report_end ORDER BY blocks DESC, org NULLS LAST
        )::INT AS place,
        org, blocks::INT AS blocks, share
    FROM day_org_texts
    QUALIFY place <= 10
),

-- The reports as text. Place 0 is the header.
report_lines AS (
    SELECT 'builder_leaderboard' AS report, report_end, 0 AS place,
        ['', 'builder_pubkey', 'blocks', 'description'] AS cells
    FROM report_days
    UNION ALL
    SELECT 'builder_leaderboard', report_end, place,
        [(place - 1)::TEXT, builder_pubkey, blocks::TEXT, description]
    FROM day_boards
    UNION ALL
    SELECT 'org_share', report_end, 0, ['', 'org', 'blocks', 'share'] FROM report_days
    UNION ALL
    SELECT 'org_share', report_end, place, [(place - 1)::TEXT, org, blocks::TEXT, share]
    FROM day_shares
),
report_cells AS (
    SELECT *, max(length(cell)) OVER (PARTITION BY report, report_end, i) - length(cell) AS spare
    FROM (
        SELECT report, report_end, place, i, coalesce(cells[i], '') AS cell
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS i FROM report_lines)
    )
),
day_tables AS (
    SELECT report, report_end,
        min(rule) || chr(10)
            || string_agg(line || chr(10) || if(place = 0, rule || chr(10), ''), '' ORDER BY place)
            || min(rule) AS table_text
    FROM (
        SELECT report, report_end, place,
            '+' || string_agg(repeat('-', length(cell) + spare + 2) || '+', '' ORDER BY i) AS rule,
            '|' || string_agg(
                repeat(' ', 1 + spare // 2) || cell || repeat(' ', 1 + spare - spare // 2) || '|',
                '' ORDER BY i
            ) AS line
        FROM report_cells
        GROUP BY ALL
    )
    GROUP BY ALL
),
day_messages AS (
    SELECT report, report_end, report_end::DATE AS report_date, total AS window_rows,
        CASE report
            WHEN 'builder_leaderboard' THEN 'Builders submitting to the relay, past 24 hours'
            WHEN 'org_share' THEN 'Builder orgs submitting to the relay, past 24h'
        END || chr(10) || '```' || table_text || '```' AS message
    FROM day_tables JOIN report_days USING (report_end)
),

-- The feed, line by line.
feed_fields AS (
    SELECT line_id, notice, notice ->> '$.delivery_id' AS id, notice ->> '$.builder_pubkey' AS key,
        notice ->> '$.inserted_at' AS time
    FROM (SELECT line_id, try_cast(raw_line AS JSON) AS notice FROM delivery_feed)
),
feed_lines AS (
    SELECT line_id,
        CASE
            WHEN json_type(notice) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN try_cast(id AS BIGINT) IS NULL OR NOT regexp_full_match(id, '[0-9]+') THEN 'bad_id'
            WHEN key IS NULL OR NOT regexp_full_match(key, '0x[0-9a-f]{96}') THEN 'bad_key'
            WHEN try_cast(time AS TIMESTAMP) IS NULL OR time LIKE '0000%' OR NOT regexp_full_match(
                time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z'
            ) THEN 'bad_time'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', try_cast(id AS BIGINT), NULL) AS delivery_id,
        if(status = 'ok', key, NULL) AS builder_pubkey,
        if(status = 'ok', try_cast(time AS TIMESTAMP), NULL) AS inserted_at
    FROM feed_fields
)
