-- Posts per label in the recent window, ranked.
WITH cut AS (SELECT * FROM stored_posts ORDER BY seq DESC LIMIT 2000),
w AS (
  SELECT seq, text, topic, timestamp, sentiment,
         make_timestamp(CAST(trunc(timestamp * 1000000) AS BIGINT)) AS datetime
  FROM cut
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp)
    AND timestamp BETWEEN -9223372036 AND 9223372036
)
SELECT sentiment, count(*)::BIGINT AS nb_messages,
       CAST(row_number() OVER (ORDER BY count(*) DESC, sentiment) AS INTEGER) AS rank
FROM w GROUP BY sentiment ORDER BY rank
