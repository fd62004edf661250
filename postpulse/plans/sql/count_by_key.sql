SELECT term AS key, count(*) AS n FROM line_tokens JOIN watched USING (term) GROUP BY term
