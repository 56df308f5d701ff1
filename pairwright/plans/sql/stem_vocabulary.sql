-- Porter's steps as patterns. A y that is a consonant is written Y on the way, so that a stem's
-- measure is the number of places where one of aeiouy is followed by any other character.
WITH counted AS (
  SELECT token, count(*) AS n, regexp_replace(token, '(^|[aeiouy])y', '\1Y', 'g') AS w
  FROM (SELECT unnest(tokens) AS token FROM side_tokens)
  GROUP BY token),
step_1a AS (
  SELECT token, n, CASE WHEN w SIMILAR TO '.*(sses|ies)' THEN w[:-3]
                        WHEN w SIMILAR TO '.*[^s]s' THEN w[:-2] ELSE w END AS w
  FROM counted),
step_1b AS (
  SELECT token, n, CASE
    WHEN w SIMILAR TO '.*[aeiouy][^aeiouy].*eed' THEN w[:-2]
    WHEN w SIMILAR TO '.*eed' OR w NOT SIMILAR TO '.*[aeiouy].*(ed|ing)' THEN w
    WHEN rest SIMILAR TO '.*(at|bl|iz)' THEN rest || 'e'
    WHEN lower(rest[-1]) = lower(rest[-2]) AND rest SIMILAR TO '.*[^aeiouylsz]' THEN rest[:-2]
    WHEN rest SIMILAR TO '[^aeiouy]+[aeiouy][^aeiouywxY]' THEN rest || 'e'
    ELSE rest END AS w
  FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS rest FROM step_1a)),
step_1c AS (
  SELECT token, n, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM step_1b),
step_2 AS (
  SELECT token, n, CASE WHEN suffix <> '' AND w SIMILAR TO ('.*[aeiouy][^aeiouy].*' || suffix)
                        THEN w[:-length(suffix) - 1] || rules[suffix] ELSE w END AS w
  FROM (
    SELECT *, MAP {
        'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
        'abli': 'able', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous',
        'ization': 'ize', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive',
        'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble'} AS rules,
      regexp_extract(w, '(' || array_to_string(map_keys(rules), '|') || ')$') AS suffix
    FROM step_1c)),
step_3 AS (
  SELECT token, n, regexp_replace(
    w, '([aeiouy][^aeiouy].*?)(?:(ic)(?:ate|iti|al)|(al)ize|ative|ful|ness)$', '\1\2\3') AS w
  FROM step_2),
step_4 AS (
  SELECT token, n, CASE WHEN rest SIMILAR TO '(.*[aeiouy][^aeiouy]){2}.*' AND w NOT SIMILAR TO '.*[^st]ion'
                        THEN rest ELSE w END AS w
  FROM (
    SELECT *, regexp_replace(
      w, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize)$', '') AS rest
    FROM step_3)),
step_5a AS (
  SELECT token, n, CASE WHEN w SIMILAR TO '.*[aeiouy][^aeiouy].*e' AND w NOT SIMILAR TO '[^aeiouy]+[aeiouy][^aeiouywxY]e'
                        THEN w[:-2] ELSE w END AS w
  FROM step_4)
SELECT token,
       CASE WHEN length(token) <= 2 THEN token
            ELSE replace(CASE WHEN w SIMILAR TO '.*ll' AND w SIMILAR TO '(.*[aeiouy][^aeiouy]){2}.*'
                              THEN w[:-2] ELSE w END, 'Y', 'y') END AS stem,
       n
FROM step_5a
