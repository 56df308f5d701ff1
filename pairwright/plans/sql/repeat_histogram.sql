WITH counts AS (
  SELECT count(*) AS x FROM question_sides WHERE is_complete GROUP BY qid),
bins AS (
  SELECT unnest(range(160))::INT AS bin,
         min(x) - (min(x) = max(x))::INT / 2 AS lo,
         max(x) + (min(x) = max(x))::INT / 2 AS hi
  FROM counts HAVING count(*) > 0)
SELECT bin,
       lo + bin * (hi - lo) / 160 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 160 AS bin_high,
       count(x) AS n_questions
FROM bins LEFT JOIN counts ON bin = least(159, floor(160 * (x - lo) / (hi - lo)))
GROUP BY bin, lo, hi
