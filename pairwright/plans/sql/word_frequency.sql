SELECT side, word, count(*) AS n
FROM (SELECT side, unnest(stems) AS word FROM side_stems WHERE is_complete)
ANTI JOIN stop_words USING (word)
GROUP BY side, word
