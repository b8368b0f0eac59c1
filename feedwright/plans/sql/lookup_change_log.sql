-- When each base's listed details changed from one pull to the next.
WITH s AS (
  SELECT base, updated_at, list_sort(list(DISTINCT [base_name, state_abv, state, phone_number])) AS st
  FROM base_loads GROUP BY base, updated_at),
l AS (SELECT *, lag(updated_at) OVER (PARTITION BY base ORDER BY updated_at) AS prev_at,
             lag(st) OVER (PARTITION BY base ORDER BY updated_at) AS prev_st FROM s)
SELECT base, updated_at, CASE WHEN prev_at IS NULL THEN NULL ELSE prev_at END AS previous_updated_at,
       CASE WHEN prev_at IS NULL THEN 'added' ELSE 'changed' END AS change
FROM l WHERE prev_at IS NULL OR st <> prev_st
