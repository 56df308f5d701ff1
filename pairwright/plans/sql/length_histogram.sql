WITH lengths AS (
  SELECT side, len(words) AS x FROM side_words WHERE is_complete),
bins AS (
  SELECT side, unnest(range(50))::INT AS bin,
         min(x) - (min(x) = max(x))::INT / 2 AS lo,
         max(x) + (min(x) = max(x))::INT / 2 AS hi
  FROM lengths GROUP BY side)
SELECT bins.side, bin,
       lo + bin * (hi - lo) / 50 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
       count(x) AS n
FROM bins
LEFT JOIN lengths ON bins.side = lengths.side AND bin = least(49, floor(50 * (x - lo) / (hi - lo)))
GROUP BY bins.side, bin, lo, hi
