SELECT line_id, count(tag)::INTEGER AS hits
FROM labelled_lines
LEFT JOIN topic_tags ON topic = 'Apple' AND contains(lower(line), lower(tag))
GROUP BY line_id
