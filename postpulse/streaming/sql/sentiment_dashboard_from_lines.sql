-- Keys are quoted as Python does it, as far as backslashes, tabs and apostrophes go.
WITH board AS (
    SELECT
        *,
        replace(replace(key, '\', '\\'), chr(9), '\t') AS escaped,
        CASE WHEN contains(key, '''') AND NOT contains(key, '"')
            THEN '"' || escaped || '"'
            ELSE '''' || replace(escaped, '''', '\''') || ''''
        END AS quoted
    FROM labelled_totals
    ORDER BY n DESC, key
    LIMIT 10
)
SELECT
    concat('[', string_agg(quoted, ', ' ORDER BY n DESC, key), ']') AS label,
    concat('[', string_agg(n, ', ' ORDER BY n DESC, key), ']') AS data,
    concat(string_agg(format('{:<40} {}', key, n), chr(10) ORDER BY n DESC, key)) AS report
FROM board
