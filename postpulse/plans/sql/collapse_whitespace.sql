SELECT post_id, trim(regexp_replace(text, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS text FROM posts
