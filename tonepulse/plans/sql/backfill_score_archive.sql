-- The archive (copies once, text present) labelled by the lexicon scorer.
WITH posts AS (SELECT DISTINCT ON (post_id) * FROM post_archive WHERE text IS NOT NULL),
toks AS (
  SELECT post_id, regexp_extract_all(replace(lower(text), 'n''t', ' not'), '\p{L}+|[.,;?!]') AS t FROM posts
),
idx AS (SELECT post_id, t, unnest(range(1, len(t) + 1)) AS i FROM toks),
ctx AS (
  SELECT post_id, t[i] AS tok, CASE WHEN i > 1 THEN t[i - 1] END AS prev,
         CASE WHEN i > 2 THEN t[i - 2] END AS prev2, t[i + 1] AS nxt
  FROM idx
),
hit AS (
  SELECT ctx.post_id, ctx.prev, ctx.prev2, ctx.nxt, tone.polarity::BIGINT AS p, boost.intensity::BIGINT AS i
  FROM ctx
  JOIN lexicon tone ON tone.word = ctx.tok AND tone.polarity IS NOT NULL
  LEFT JOIN lexicon boost ON boost.word = ctx.prev AND boost.intensity IS NOT NULL
),
base AS (
  SELECT post_id, prev, prev2, nxt, i,
         CASE WHEN i IS NULL THEN p * 800 ELSE greatest(least(p * i * 8, 80000), -80000) END AS b
  FROM hit
),
boosted AS (
  SELECT post_id, prev, prev2, i,
         CASE WHEN nxt = '!' THEN greatest(least(b * 5 // 4, 80000), -80000) ELSE b END AS b
  FROM base
),
units AS (
  SELECT post_id,
         CASE WHEN prev IN ('no', 'not', 'never')
                   OR ((i IS NOT NULL OR prev = 'a') AND prev2 IN ('no', 'not', 'never'))
              THEN -b // 2 ELSE b END AS u
  FROM boosted
),
sums AS (SELECT post_id, sum(u)::BIGINT AS u, count(*)::BIGINT AS n FROM units GROUP BY post_id),
scored AS (
  SELECT p.*, coalesce(sums.u / (sums.n * 80000.0), 0.0) AS polarity
  FROM posts p LEFT JOIN sums USING (post_id)
),
labelled AS (
  SELECT *, CASE WHEN polarity > 0 THEN 'POSITIF' WHEN polarity < 0 THEN 'NEGATIF' ELSE 'NEUTRE' END AS sentiment FROM scored
)
SELECT post_id, author, topic, text, timestamp, polarity, sentiment FROM labelled
