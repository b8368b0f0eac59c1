-- uses: case_identity
-- The five concluded cases whose charges are most like those of each open case.
WITH codes AS (
  SELECT case_id AS fk_id, list(DISTINCT code) AS codes FROM case_charge_loads WHERE code <> '' GROUP BY case_id),
pending AS (
  SELECT c.fk_id, i.case_key, c.case_type, codes
  FROM case_loads c JOIN case_identity i USING (fk_id) JOIN codes USING (fk_id)
  WHERE c.updated_at = (SELECT max(updated_at) FROM case_loads) AND c.trial_completion_date IS NULL),
newest AS (
  SELECT c.fk_id, i.case_key, c.case_type, c.verdict, c.sentence
  FROM case_loads c JOIN case_identity i USING (fk_id) WHERE c.trial_completion_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i.case_key ORDER BY c.updated_at DESC, c.fk_id) = 1),
pairs AS (
  SELECT p.fk_id, p.case_type IS DISTINCT FROM n.case_type AS other_kind, n.case_key AS similar_case, n.verdict, n.sentence,
    len(list_intersect(p.codes, c.codes)) AS shared, shared / (len(p.codes) + len(c.codes) - shared) AS similarity
  FROM pending p JOIN (newest n JOIN codes c USING (fk_id)) ON p.case_key <> n.case_key AND list_has_any(p.codes, c.codes))
SELECT fk_id, CAST(row_number() OVER (PARTITION BY fk_id ORDER BY similarity DESC, other_kind, similar_case) AS INT) AS place,
  similar_case, similarity, verdict, sentence
FROM pairs QUALIFY place <= 5
