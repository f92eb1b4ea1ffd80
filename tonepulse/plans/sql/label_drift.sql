-- Stored labels against current lexicon labels, with each cell's share of its stored label.
WITH toks AS (
  SELECT seq, regexp_extract_all(replace(lower(text), 'n''t', ' not'), '\p{L}+|[.,;?!]') AS t FROM stored_posts
),
idx AS (SELECT seq, t, unnest(range(1, len(t) + 1)) AS i FROM toks),
ctx AS (
  SELECT seq, t[i] AS tok, CASE WHEN i > 1 THEN t[i - 1] END AS prev,
         CASE WHEN i > 2 THEN t[i - 2] END AS prev2, t[i + 1] AS nxt
  FROM idx
),
hit AS (
  SELECT ctx.seq, ctx.prev, ctx.prev2, ctx.nxt, tone.polarity::BIGINT AS p, boost.intensity::BIGINT AS i
  FROM ctx
  JOIN lexicon tone ON tone.word = ctx.tok AND tone.polarity IS NOT NULL
  LEFT JOIN lexicon boost ON boost.word = ctx.prev AND boost.intensity IS NOT NULL
),
base AS (
  SELECT seq, prev, prev2, nxt, i,
         CASE WHEN i IS NULL THEN p * 800 ELSE greatest(least(p * i * 8, 80000), -80000) END AS b
  FROM hit
),
boosted AS (
  SELECT seq, prev, prev2, i,
         CASE WHEN nxt = '!' THEN greatest(least(b * 5 // 4, 80000), -80000) ELSE b END AS b
  FROM base
),
units AS (
  SELECT seq,
         CASE WHEN prev IN ('no', 'not', 'never')
                   OR ((i IS NOT NULL OR prev = 'a') AND prev2 IN ('no', 'not', 'never'))
              THEN -b // 2 ELSE b END AS u
  FROM boosted
),
sums AS (SELECT seq, sum(u)::BIGINT AS u, count(*)::BIGINT AS n FROM units GROUP BY seq),
scored AS (
  SELECT s.*, coalesce(sums.u, 0) AS u, coalesce(sums.n, 0) AS n,
         coalesce(sums.u / (sums.n * 80000.0), 0.0) AS polarity
  FROM stored_posts s LEFT JOIN sums USING (seq)
)
,
relabelled AS (
  SELECT sentiment AS stored_sentiment,
         CASE WHEN polarity > 0 THEN 'POSITIF' WHEN polarity < 0 THEN 'NEGATIF' ELSE 'NEUTRE' END AS current_sentiment
  FROM scored
)
SELECT stored_sentiment, current_sentiment, count(*)::BIGINT AS nb_posts,
       count(*) / sum(count(*)) OVER (PARTITION BY stored_sentiment) * 100 AS pct
FROM relabelled GROUP BY stored_sentiment, current_sentiment
