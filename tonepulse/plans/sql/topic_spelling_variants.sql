-- Raw topics colliding once trimmed of Unicode White_Space and lower-cased.
WITH t AS (
  SELECT topic, count(*)::BIGINT AS nb_messages, lower(regexp_replace(topic, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS normal
  FROM stored_posts WHERE topic IS NOT NULL GROUP BY topic
)
SELECT normal, topic, nb_messages FROM t QUALIFY count(*) OVER (PARTITION BY normal) >= 2
