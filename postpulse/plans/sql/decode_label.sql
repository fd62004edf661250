SELECT line_id, split_part(line, '|||||', 2) AS sentiment
FROM labelled_lines
WHERE contains(line, '|||||')
