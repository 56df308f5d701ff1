-- One row per question and distinct stem of its smallest text, with all of those stems.
SELECT qid, stems, unnest(stems) AS word
FROM (SELECT qid, list_distinct(arg_min(stems, question)) AS stems FROM side_stems GROUP BY qid)
