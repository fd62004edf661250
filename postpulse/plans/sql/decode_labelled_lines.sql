SELECT
    line_id,
    fields[1] AS text,
    fields[2] AS label,
    CASE
        WHEN len(fields) = 1 THEN 'unlabelled'
        WHEN len(fields) = 2 AND fields[2] IN ('positive', 'neutral', 'negative') THEN 'ok'
        ELSE 'garbled'
    END AS status
FROM (SELECT line_id, string_split(line, '|||||') AS fields FROM labelled_lines)
