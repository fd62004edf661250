SELECT line_id, line FROM labelled_lines WHERE contains(line, '|||||')
