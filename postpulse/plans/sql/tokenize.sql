SELECT line_id, unnest(string_split(line, ' ')) AS token FROM text_lines
