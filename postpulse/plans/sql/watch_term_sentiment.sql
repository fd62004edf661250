SELECT
    term,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'negative') AS negative
FROM english_posts
JOIN (SELECT DISTINCT text, term FROM text_tokens JOIN watched USING (term)) USING (text)
JOIN text_scores USING (text)
GROUP BY term
