SELECT line_id, line
FROM labelled_lines
SEMI JOIN topic_tags ON topic = 'Apple' AND contains(lower(line), lower(tag))
