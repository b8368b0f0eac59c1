-- Base keys added, removed or changed between consecutive base pulls.
WITH k AS (SELECT *, md5(coalesce(base_name,'None') || coalesce(base,'None')) AS primary_key FROM base_loads),
pulls AS (SELECT updated_at AS from_at, lead(updated_at) OVER (ORDER BY updated_at) AS to_at
          FROM (SELECT DISTINCT updated_at FROM k)),
s AS (SELECT primary_key, updated_at, min(base) AS base,
             list_sort(list(DISTINCT [state_abv, state, phone_number])) AS st FROM k GROUP BY primary_key, updated_at),
f AS (SELECT p.from_at, p.to_at, s.primary_key, s.base, s.st FROM pulls p JOIN s ON s.updated_at = p.from_at WHERE p.to_at IS NOT NULL),
t AS (SELECT p.from_at, p.to_at, s.primary_key, s.base, s.st FROM pulls p JOIN s ON s.updated_at = p.to_at WHERE p.to_at IS NOT NULL)
SELECT coalesce(f.from_at, t.from_at) AS from_updated_at, coalesce(f.to_at, t.to_at) AS to_updated_at,
       coalesce(f.primary_key, t.primary_key) AS primary_key, coalesce(t.base, f.base) AS base,
       CASE WHEN f.primary_key IS NULL THEN 'added' WHEN t.primary_key IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM f FULL OUTER JOIN t ON f.from_at = t.from_at AND f.primary_key = t.primary_key
WHERE f.primary_key IS NULL OR t.primary_key IS NULL OR f.st <> t.st
