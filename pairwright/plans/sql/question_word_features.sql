WITH coded AS (
  SELECT id, side, coalesce((list_any_value(
    [list_position(['what', 'who', 'where', 'when', 'why', 'how'], word) FOR word IN words]
  ) - 1) / 6, -1) AS code
  FROM side_words)
SELECT id, a.code AS q1_code, b.code AS q2_code, abs(a.code - b.code) AS code_diff
FROM coded a JOIN coded b USING (id)
WHERE a.side = 1 AND b.side = 2
