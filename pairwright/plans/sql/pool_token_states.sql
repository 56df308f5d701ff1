WITH well_formed AS (
  SELECT qid, hidden_states::DOUBLE[][] AS states,
         list_filter(states, lambda state, place: attention_mask[place] = 1) AS tokens
  FROM token_states
  WHERE len(hidden_states) = len(attention_mask)
    AND list_bool_and([coalesce(len(state) = 16 AND len([x FOR x IN state IF isfinite(x)]) = 16, false)
                       FOR state IN hidden_states]))
SELECT qid, len(tokens)::INT AS n_tokens,
       [coalesce(list_avg([state[d] FOR state IN tokens]), 0) FOR d IN range(1, 17)] AS mean_vector,
       [coalesce(list_max([state[d] FOR state IN tokens]), -1e9) FOR d IN range(1, 17)] AS max_vector,
       states[1] AS first_vector
FROM well_formed
