WITH shared AS (
  SELECT a.is_duplicate, len(list_intersect(a.stems, b.stems)) AS value
  FROM side_stems a JOIN side_stems b USING (id)
  WHERE a.side = 1 AND b.side = 2 AND a.is_duplicate IN (0, 1)),
grids AS (
  SELECT *, lo - 3 * h + point * (hi - lo + 6 * h) / 199 AS x
  FROM (
    SELECT is_duplicate, unnest(range(200))::INT AS point, min(value) AS lo, max(value) AS hi,
           2 * stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM shared GROUP BY is_duplicate HAVING min(value) < max(value))),
curves AS (
  SELECT is_duplicate, point, x, avg(exp(-0.5 * pow((x - value) / h, 2)) / (h * sqrt(2 * pi()))) AS y
  FROM grids JOIN shared USING (is_duplicate)
  GROUP BY is_duplicate, point, x)
SELECT is_duplicate, point, x, CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density
FROM curves
