-- One majority label per annotated post from each rater's latest valid vote.
WITH latest AS (
  SELECT post_id, rater, label FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, rater ORDER BY annotated_at DESC, annotation_id DESC) AS k FROM annotations
  ) WHERE k = 1
),
votes AS (
  SELECT post_id, rater, upper(regexp_replace(label, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS vote FROM latest
),
valid AS (SELECT * FROM votes WHERE vote IN ('POSITIF', 'NEGATIF', 'NEUTRE')),
tally AS (
  SELECT post_id, count(*)::BIGINT AS nb_votes,
         count(*) FILTER (WHERE vote = 'POSITIF') AS pos, count(*) FILTER (WHERE vote = 'NEGATIF') AS neg,
         count(*) FILTER (WHERE vote = 'NEUTRE') AS neu
  FROM valid GROUP BY post_id
),
majority AS (
  SELECT post_id, nb_votes,
         CASE WHEN pos > neg AND pos > neu THEN 'POSITIF' WHEN neg > pos AND neg > neu THEN 'NEGATIF'
              WHEN neu > pos AND neu > neg THEN 'NEUTRE' END AS majority
  FROM tally
)
SELECT post_id, nb_votes, majority FROM majority
