WITH requests AS (
  SELECT post_id, "user".id AS author, created_at, regexp_matches(text, '\ART @[^ :]+: ') AS share,
         regexp_replace(text, '\ART @[^ :]+: ', '') AS text
  FROM posts)
SELECT text, count(DISTINCT post_id) AS posts, count(DISTINCT post_id) FILTER (share) AS shares,
       count(DISTINCT author) AS authors, min(created_at) AS first_created_at
FROM requests
WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])(blood|plasma|#blood|#bloodrequired|#bloodmatters|#blooddrive|#donateblood|#needblood)($|[^\p{L}\p{Nd}_])')
  AND (contains(text, 'urgent') OR contains(text, 'need') OR contains(text, 'emergency') OR contains(text, 'required'))
GROUP BY text
