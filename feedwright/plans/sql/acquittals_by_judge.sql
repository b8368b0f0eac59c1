-- uses: case_identity
-- Acquittals before each judge, and how many the charges of the same cases suggest.
WITH cases AS (
  SELECT c.fk_id, CAST(c.verdict = 'Not Guilty' AS INT) AS acquitted
  FROM case_loads c JOIN case_identity i USING (fk_id)
  WHERE c.trial_completion_date IS NOT NULL AND c.verdict <> ''
  QUALIFY row_number() OVER (PARTITION BY i.case_key ORDER BY c.updated_at DESC, c.fk_id) = 1),
codes AS (SELECT DISTINCT fk_id, acquitted, code FROM cases JOIN case_charge_loads ON case_id = fk_id WHERE code <> ''),
rates AS (SELECT code, avg(acquitted) AS rate FROM codes GROUP BY code),
expected AS (SELECT fk_id, avg(rate) AS expected FROM codes JOIN rates USING (code) GROUP BY fk_id),
judges AS (
  SELECT DISTINCT case_id AS fk_id, regexp_replace(field, '^\s+|\s+$', '', 'g') AS judge
  FROM (SELECT case_id, unnest(string_split(name, ',')) AS field FROM case_personnel_loads WHERE contains(lower(title), 'judge')))
SELECT judge, count(*) AS n_cases, CAST(sum(acquitted) AS BIGINT) AS n_acquitted,
  sum(coalesce(expected, (SELECT avg(acquitted) FROM cases))) AS expected_acquitted,
  CASE WHEN expected_acquitted > 0 THEN n_acquitted / expected_acquitted END AS ratio
FROM judges JOIN cases USING (fk_id) LEFT JOIN expected USING (fk_id) WHERE judge <> '' GROUP BY judge
