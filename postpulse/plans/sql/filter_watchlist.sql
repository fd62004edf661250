SELECT *
FROM (SELECT line_id, unnest(string_split(line, ' ')) AS token FROM text_lines)
WHERE lower(token) IN (SELECT lower(term) FROM watch_terms WHERE term <> '')
