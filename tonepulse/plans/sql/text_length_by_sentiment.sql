-- Text length statistics per stored label (code points; blank = only Unicode White_Space).
SELECT sentiment, count(*)::BIGINT AS nb_posts, avg(length(text)) AS mean_chars, max(length(text))::BIGINT AS max_chars,
       count(*) FILTER (WHERE regexp_full_match(text, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))::BIGINT AS empty_posts
FROM stored_posts GROUP BY sentiment
