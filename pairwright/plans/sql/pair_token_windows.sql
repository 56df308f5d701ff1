WITH sized AS (
  SELECT id, a.is_duplicate, a.words AS words1, b.words AS words2,
         len(words1) AS n1, len(words2) AS n2,
         CASE WHEN n1 + n2 <= 253 THEN n1
              WHEN n1 <= n2 THEN least(n1, 126)
              ELSE 253 - least(n2, 126) END AS kept1,
         least(n2, 253 - kept1) AS kept2
  FROM side_words a JOIN side_words b USING (id)
  WHERE a.side = 1 AND b.side = 2 AND a.has_texts AND a.is_duplicate IN (0, 1))
SELECT id, is_duplicate,
       list_resize(['[CLS]'] || words1[:kept1] || ['[SEP]'] || words2[:kept2] || ['[SEP]'],
                   256, '[PAD]') AS tokens,
       [(token <> '[PAD]')::INT FOR token IN tokens] AS attention_mask,
       (n1 + n2 - kept1 - kept2)::INT AS n_cut
FROM sized
