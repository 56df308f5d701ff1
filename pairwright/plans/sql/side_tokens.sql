-- The normalised tokens of each text.
WITH expanded AS (
  -- Short forms with their spelled-out forms, in the order in which they are replaced.
  SELECT *, list_reduce([
      [',000,000', 'm'], [',000', 'k'], ['′', ''''], ['’', ''''], ['won''t', 'will not'],
      ['cannot', 'can not'], ['can''t', 'can not'], ['n''t', ' not'], ['what''s', 'what is'],
      ['it''s', 'it is'], ['''ve', ' have'], ['i''m', 'i am'], ['''re', ' are'],
      ['he''s', 'he is'], ['she''s', 'she is'], ['''s', ' own'], ['%', ' percent '],
      ['₹', ' rupee '], ['$', ' dollar '], ['€', ' euro '], ['''ll', ' will']],
    lambda text, rule: [replace(text[1], rule[1], rule[2])], [lowered])[1] AS spelled_out
  FROM question_sides)
SELECT *, regexp_extract_all(
  regexp_replace(regexp_replace(spelled_out, '([0-9]+)000000', '\1m', 'g'), '([0-9]+)000', '\1k', 'g'),
  '[\pL\pN_]+') AS tokens
FROM expanded
