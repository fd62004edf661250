SELECT post_id, trim(regexp_replace(cleaned, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS clean_text
FROM posts LEFT JOIN text_cleaned USING (text)
