SELECT unnest(regexp_split_to_array(text || chr(10) || repeat('-', 42), '\r\n|\r|\n')) AS line
FROM english_posts SEMI JOIN keywords ON contains(lower(text), term)
