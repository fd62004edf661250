SELECT row_number() OVER (ORDER BY count(*) DESC, key) AS rank, key, count(*) AS n
FROM (SELECT unnest(string_split(lower(line), ' ')) AS key FROM text_lines)
GROUP BY key
