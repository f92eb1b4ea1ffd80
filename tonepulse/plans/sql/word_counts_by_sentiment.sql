-- Twenty most frequent words per stored label.
WITH w AS (SELECT sentiment, unnest(regexp_extract_all(replace(lower(text), 'n''t', ' not'), '\p{L}+')) AS word FROM stored_posts),
c AS (SELECT sentiment, word, count(*)::BIGINT AS nb FROM w GROUP BY ALL)
SELECT sentiment, rank::INTEGER AS rank, word, nb FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY nb DESC, word) AS rank FROM c
) WHERE rank <= 20
