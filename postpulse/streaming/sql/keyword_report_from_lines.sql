SELECT
    row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS rank,
    term AS key,
    count(*) AS n,
    term || ': ' || count(*) AS line
FROM line_tokens JOIN keywords USING (term)
GROUP BY term
