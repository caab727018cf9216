WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY org ORDER BY blocks DESC, builder_pubkey) AS place
    FROM key_blocks JOIN memberships USING (builder_pubkey)
    QUALIFY place <= 20
), grid AS (
    SELECT org, place, [(place - 1)::TEXT, builder_pubkey, blocks::TEXT] AS cells FROM listed
    UNION
    SELECT org, 0, ['', 'builder_pubkey', 'blocks'] FROM listed
), cells AS (
    SELECT *, max(length(cell)) OVER (PARTITION BY org, i) - length(cell) AS spare
    FROM (SELECT org, place, unnest([1, 2, 3]) AS i, unnest(cells) AS cell FROM grid)
), lines AS (
    SELECT org, place,
        '+' || string_agg(repeat('-', length(cell) + spare + 2) || '+', '' ORDER BY i) AS rule,
        '|' || string_agg(
            repeat(' ', 1 + spare // 2) || cell || repeat(' ', 1 + spare - spare // 2) || '|',
            '' ORDER BY i
        ) AS line
    FROM cells
    GROUP BY ALL
)
SELECT org,
    min(rule) || chr(10)
        || string_agg(line || chr(10) || if(place = 0, rule || chr(10), ''), '' ORDER BY place)
        || min(rule) AS table_text
FROM lines
GROUP BY org
