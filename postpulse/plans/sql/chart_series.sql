SELECT
    concat('[', string_agg('''' || term || '''', ', ' ORDER BY n DESC, term), ']') AS label,
    concat('[', string_agg(n, ', ' ORDER BY n DESC, term), ']') AS data
FROM (SELECT term, count(*) AS n FROM post_tokens JOIN watched_hashtags USING (term) GROUP BY term)
