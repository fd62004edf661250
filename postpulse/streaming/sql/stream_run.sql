SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS rank, term AS key, count(*) AS n
FROM line_tokens JOIN watched USING (term)
GROUP BY term
QUALIFY rank <= 10
