WITH cells AS (
    SELECT 'deliveries' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM delivered)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'builders', * FROM builders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'aliases', * FROM aliases UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'block_profits', * FROM (SELECT COLUMNS(*)::TEXT FROM measurements)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), directory AS (
    SELECT 'deliveries' AS table_name, column_name, column_type FROM (DESCRIBE deliveries)
    UNION ALL SELECT 'builders', column_name, column_type FROM (DESCRIBE builders)
    UNION ALL SELECT 'aliases', column_name, column_type FROM (DESCRIBE aliases)
    UNION ALL SELECT 'block_profits', column_name, column_type FROM (DESCRIBE block_profits)
)
SELECT table_name, column_name,
    count(cells.table_name) AS n_rows,
    count(cells.table_name) - count(cell) AS n_null,
    count(*) FILTER (cell = '') AS n_empty,
    count(DISTINCT cell) AS n_distinct,
    (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM directory LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
