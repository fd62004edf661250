SELECT msg_id, text || chr(10) || repeat('-', 42) || chr(10) AS record
FROM english_feed SEMI JOIN keywords ON contains(lower(text), term)
