SELECT id, side,
       list_resize(['[CLS]'] || words[:126] || ['[SEP]'], 128, '[PAD]') AS tokens,
       [(token <> '[PAD]')::INT FOR token IN tokens] AS attention_mask,
       len(words[127:])::INT AS n_cut
FROM side_words
