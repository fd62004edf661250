SELECT post_id, text FROM posts SEMI JOIN keywords ON contains(lower(text), term)
