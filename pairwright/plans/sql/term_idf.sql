SELECT term, count(*) AS df,
       ln((1 + (SELECT count(*) FROM question_sides)) / (1 + count(*))) + 1 AS idf
FROM (SELECT DISTINCT * FROM side_terms)
GROUP BY term
