SELECT unnest(regexp_split_to_array(text || '|||||' || sentiment, '\r\n|\r|\n')) AS line
FROM english_feed SEMI JOIN text_topics USING (text) JOIN text_scores USING (text)
