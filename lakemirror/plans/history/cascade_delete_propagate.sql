WITH RECURSIVE post AS (
    SELECT pk, op, image['parent_id'] AS parent FROM last_change_by_id
    WHERE db = 'cms' AND tb = 'post' AND dt IS NULL
),
removed AS (
    SELECT pk, pk AS deleted_ancestor, 0::BIGINT AS depth FROM post WHERE op = 'DELETE'
    UNION ALL
    SELECT post.pk, deleted_ancestor, depth + 1
    FROM post JOIN removed ON parent = removed.pk
    WHERE op <> 'DELETE'
)
SELECT * FROM removed WHERE depth > 0
