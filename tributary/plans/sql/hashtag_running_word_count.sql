SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])#france($|[^\p{L}\p{Nd}_])'))
GROUP BY word
