WITH listed AS (
  SELECT id, side, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list,
         CASE WHEN min(len(stems)) OVER (PARTITION BY id) > 0 THEN stems ELSE [] END AS tokens
  FROM side_stems WHERE has_texts),
sides AS (
  SELECT id, side, tokens,
         [token FOR token IN tokens IF NOT list_contains(stop_list, token)] AS content,
         list_intersect(tokens, stop_list) AS stops,
         list_unique(content)::INT AS n_content
  FROM listed)
SELECT id,
  len(list_intersect(a.content, b.content)) / (least(a.n_content, b.n_content) + 1e-6) AS cwc_min,
  len(list_intersect(a.content, b.content)) / (greatest(a.n_content, b.n_content) + 1e-6) AS cwc_max,
  len(list_intersect(a.stops, b.stops)) / (least(len(a.stops), len(b.stops)) + 1e-6) AS csc_min,
  len(list_intersect(a.stops, b.stops)) / (greatest(len(a.stops), len(b.stops)) + 1e-6) AS csc_max,
  len(list_intersect(a.tokens, b.tokens)) / (least(len(a.tokens), len(b.tokens)) + 1e-6) AS ctc_min,
  len(list_intersect(a.tokens, b.tokens)) / (greatest(len(a.tokens), len(b.tokens)) + 1e-6) AS ctc_max,
  coalesce(a.tokens[-1] = b.tokens[-1], false)::INT AS last_word_eq,
  coalesce(a.tokens[1] = b.tokens[1], false)::INT AS first_word_eq,
  abs(len(a.tokens) - len(b.tokens))::INT AS abs_len_diff,
  (list_unique(a.tokens) + list_unique(b.tokens)) / 2 AS mean_len,
  coalesce(a.content[1] = b.content[1], false)::INT AS first_word_eq_cw,
  coalesce(a.content[-1] = b.content[-1], false)::INT AS last_word_eq_cw,
  abs(a.n_content - b.n_content) AS abs_len_diff_cw,
  (a.n_content + b.n_content) / 2 AS mean_len_cw
FROM sides a JOIN sides b USING (id)
WHERE a.side = 1 AND b.side = 2
