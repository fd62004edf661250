SELECT unnest(regexp_split_to_array(text || chr(10), '\r\n|\r|\n')[:-2]) AS line
FROM english_posts
WHERE contains(text, '#') OR (lon BETWEEN -130 AND 100 AND lat BETWEEN -20 AND 50)
