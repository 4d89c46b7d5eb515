WITH layout AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS column_no,
           column_type <> 'VARCHAR' AS is_numeric
    FROM (DESCRIBE traders)
), counts AS (
    SELECT column_name, cell, count(*) AS n
    FROM (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM traders)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    GROUP BY ALL
)
SELECT column_name, column_no, is_numeric,
       (SELECT count(*) FROM traders) AS row_count,
       coalesce(sum(n), 0)::BIGINT AS non_null,
       count(cell) AS distinct_values,
       if(is_numeric, NULL, first(cell ORDER BY n DESC, cell)) AS top_value,
       if(is_numeric, NULL, max(n)) AS top_count
FROM layout LEFT JOIN counts USING (column_name)
GROUP BY column_name, column_no, is_numeric
