-- The flat columns of the relation nodes, with their paths.
WITH keys AS (
    SELECT
        object_key,
        path,
        coalesce(bool_and(kind = 'object') FILTER (kind != 'null'), false) AS is_opened,
        CASE
            WHEN bool_and(kind = 'boolean') FILTER (kind != 'null') THEN 'tinyint'
            WHEN bool_and(kind = 'integer') FILTER (kind != 'null') THEN 'bigint'
            WHEN bool_and(kind IN ('null', 'integer', 'huge', 'float', 'nan')) AND bool_or(kind IN ('float', 'nan')) THEN 'double'
            ELSE 'string'
        END AS column_type,
        bool_or(kind = 'array') AS has_arrays,
        count(*) FILTER (kind NOT IN ('null', 'nan')) AS non_null
    FROM nodes
    GROUP BY object_key, path
),
leaves AS (
    SELECT object_key, path, replace(path[2:], chr(31), '_') AS column_name, column_type, has_arrays, non_null
    FROM keys
    WHERE NOT is_opened AND NOT EXISTS (
        SELECT 1 FROM keys AS above
        WHERE above.object_key = keys.object_key AND NOT above.is_opened AND starts_with(keys.path, above.path || chr(31))
    )
)
SELECT * FROM leaves
QUALIFY count(*) OVER (PARTITION BY object_key) = count(DISTINCT column_name) OVER (PARTITION BY object_key)
