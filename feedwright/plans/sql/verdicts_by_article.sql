-- uses: stg_charge_codes
-- Concluded cases of the latest case pull per article of their charges and verdict.
WITH c AS (
  SELECT fk_id, verdict FROM case_loads
  WHERE updated_at = (SELECT max(updated_at) FROM case_loads)
    AND trial_completion_date IS NOT NULL AND verdict IS NOT NULL AND verdict <> ''
),
arts AS (SELECT DISTINCT code, article FROM stg_charge_codes),
m AS (
  SELECT a.article, c.verdict, c.fk_id
  FROM case_charge_loads ch JOIN c ON ch.case_id = c.fk_id
  LEFT JOIN arts a ON ch.code = a.code
),
g AS (SELECT article, verdict, count(DISTINCT fk_id) AS n_cases FROM m GROUP BY article, verdict)
SELECT article, verdict, n_cases, n_cases / sum(n_cases) OVER (PARTITION BY article) AS share FROM g
