WITH r AS (SELECT DISTINCT review_id, lower(ReviewText) AS t FROM reviews),
tok AS (SELECT review_id, regexp_extract_all(t, '[\p{L}\p{Nd}]+') AS w,
               trim(regexp_replace(t, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS s FROM r),
grams AS (
  SELECT review_id, 'word1' AS kind, unnest(w) AS gram FROM tok
  UNION ALL
  SELECT review_id, 'word2', unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) FROM tok
  UNION ALL
  SELECT review_id, 'char3', unnest(list_transform(range(1, greatest(length(s) - 1, 1)), lambda i: substr(s, i, 3))) FROM tok
)
SELECT review_id, kind, gram, count(*)::INTEGER AS count FROM grams GROUP BY review_id, kind, gram
