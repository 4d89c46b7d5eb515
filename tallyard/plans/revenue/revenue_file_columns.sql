WITH files AS (
    SELECT DISTINCT payload_id, if(ends_with(request_arg, '.tsv'), chr(9), ',') AS separator,
           regexp_split_to_array(body, '\r?\n') AS lines
    FROM landed_payloads
    WHERE feed = 'revenue_file'
), lines AS (
    SELECT separator, replace(lines[1], ' ', '') AS first_line, unnest(lines[2:]) AS line,
           '("(?:[^"]|"")*"|[^' || separator || ']*)' || separator AS pattern
    FROM files
), split AS (
    SELECT regexp_extract_all(first_line || separator, pattern, 1) AS headings,
           regexp_extract_all(line || separator, pattern, 1) AS cells
    FROM lines
    WHERE line <> ''
), pairs AS (
    SELECT [unnest(headings), unnest(cells)] AS pair FROM split WHERE len(cells) <= len(headings)
), cells AS (
    SELECT [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN pair] AS bare,
           bare[1] AS column_name, bare[2] AS text
    FROM pairs
), judged AS (
    SELECT column_name,
           text NOT IN ('', '#N/A', 'N/A', 'n/a', 'NA', '<NA>', 'NaN', 'nan', 'None', 'NULL',
                        'null') AS is_filled,
           text IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE') AS is_truth,
           text SIMILAR TO '-?(0|[1-9]\d*)' AND try_cast(text AS BIGINT) IS NOT NULL AS is_whole,
           text SIMILAR TO '-?((0|[1-9]\d*)(\.\d*)?|\.\d+)([eE][-+]?\d{1,3})?' AND if(
               text SIMILAR TO '-?\d+',
               abs(try_cast(text AS HUGEINT)) <= 9007199254740992,
               isfinite(try_cast(text AS DOUBLE))
           ) AS is_number,
           text SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
               AND try_cast(text[:10] AS DATE) IS NOT NULL AS is_moment,
           is_moment AND length(text) = 10 AS is_day
    FROM cells
    WHERE column_name <> ''
), counts AS (
    SELECT column_name, count(*) FILTER (is_filled) AS filled_cells,
           count(*) - filled_cells AS missing_cells,
           [count(*) FILTER (is_truth), count(*) FILTER (is_whole), count(*) FILTER (is_number),
            count(*) FILTER (is_day), count(*) FILTER (is_moment)] AS held,
           list_max(held) AS most,
           most > 0 AND 20 * (filled_cells - most) <= filled_cells AS is_typed
    FROM judged
    GROUP BY column_name
)
SELECT column_name,
       if(is_typed,
          ['boolean', 'bigint', 'double', 'date', 'timestamp_ntz'][list_position(held, most)],
          'string') AS data_type,
       filled_cells, missing_cells, if(is_typed, filled_cells - most, 0) AS unfit_cells
FROM counts
