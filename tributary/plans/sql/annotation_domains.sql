WITH names AS (
  SELECT post_id, received_at,
         list_filter(list_transform(context_annotations, lambda a: a.domain.name), lambda v: v IS NOT NULL) AS n
  FROM posts
)
SELECT post_id, received_at,
       coalesce(array_to_string(list_filter(n, lambda x, i: list_position(n, x) = i), ','), '') AS domains
FROM names
