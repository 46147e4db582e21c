-- Row images (one per seq, deletes excluded) with op and the qualified table
-- name appended as fields of the JSON object.
WITH env AS (SELECT DISTINCT ON (seq) * FROM change_feed WHERE after IS NOT NULL),
obj AS (SELECT * FROM env WHERE regexp_matches(after, '^\s*\{[\s\S]*\}\s*$')),
parts AS (
  SELECT seq, op, concat_ws('.', source.db, source."schema", source."table") AS table_name,
         regexp_replace(after, '\}\s*$', '') AS body
  FROM obj
)
SELECT seq, op, table_name,
       body || CASE WHEN regexp_replace(body, '^\s*\{\s*', '') = '' THEN '' ELSE ',' END
            || substring(CAST(json_object('op', op, 'table_name', table_name) AS VARCHAR), 2) AS data
FROM parts
