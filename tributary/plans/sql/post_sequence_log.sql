WITH tagged AS (
  SELECT post_id, received_at, created_at, text, context_annotations FROM posts WHERE regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])#france($|[^\p{L}\p{Nd}_])')
),
names AS (
  SELECT *, list_filter(list_transform(context_annotations, lambda a: a.domain.name), lambda v: v IS NOT NULL) AS n FROM tagged
)
SELECT row_number() OVER (ORDER BY date_trunc('second', received_at), created_at, post_id, received_at)::BIGINT AS seq,
       post_id, received_at, text,
       coalesce(array_to_string(list_filter(n, lambda x, i: list_position(n, x) = i), ','), '') AS domains
FROM names
