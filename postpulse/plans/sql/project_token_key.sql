SELECT *, lower(token) AS key
FROM (SELECT line_id, unnest(string_split(line, ' ')) AS token FROM text_lines)
