-- Payloads carried by two or more records of the posts topic.
WITH r AS (SELECT * FROM post_stream WHERE topic = 'social_posts' AND value IS NOT NULL),
c AS (
  SELECT value, count(*) OVER (PARTITION BY value) AS copies, max(timestamp) OVER (PARTITION BY value) AS last_timestamp,
         row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS k, partition, "offset"
  FROM r
)
SELECT value, copies::BIGINT AS copies, partition AS first_partition, "offset" AS first_offset, last_timestamp
FROM c WHERE k = 1 AND copies >= 2
