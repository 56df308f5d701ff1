WITH sheet AS (
  SELECT DISTINCT id, list_value(is_duplicate, *COLUMNS('_feat_')) AS cells FROM feature_sheet),
converted AS (
  SELECT *, [CASE WHEN cell SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
                   AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
             FOR cell IN cells] AS numbers
  FROM sheet)
SELECT id,
       CASE WHEN numbers[1] IN (0, 1) THEN numbers[1]::INT END AS is_duplicate,
       numbers[2:] AS features,
       (16 - list_count(cells[2:]))::INT AS n_null_before,
       (16 - list_count(numbers[2:]))::INT AS n_null_after
FROM converted
