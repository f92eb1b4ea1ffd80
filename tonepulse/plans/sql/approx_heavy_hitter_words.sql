-- Words with at least half a percent of all word occurrences, exact counts.
WITH w AS (SELECT unnest(regexp_extract_all(replace(lower(text), 'n''t', ' not'), '\p{L}+')) AS word FROM stored_posts),
c AS (SELECT word, count(*)::BIGINT AS est_count FROM w GROUP BY word)
SELECT word, est_count FROM c WHERE est_count >= 0.005 * (SELECT sum(est_count) FROM c)
