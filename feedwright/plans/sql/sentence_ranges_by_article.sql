-- uses: case_identity, sentence_terms, stg_charge_codes
-- Convictions per article and case type: how many led to confinement or discharge, and quartiles of the months.
WITH newest AS (
  SELECT c.fk_id, c.case_type, c.verdict, c.sentence
  FROM case_loads c JOIN case_identity i USING (fk_id) WHERE c.trial_completion_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY i.case_key ORDER BY c.updated_at DESC, c.fk_id) = 1),
articles AS (SELECT DISTINCT code, article FROM stg_charge_codes),
charged AS (
  SELECT DISTINCT n.fk_id, n.case_type, a.article
  FROM newest n JOIN case_charge_loads ch ON ch.case_id = n.fk_id LEFT JOIN articles a ON a.code = ch.code
  WHERE n.sentence IS NOT NULL AND n.verdict NOT IN ('', 'Not Guilty'))
SELECT article, case_type, count(*) AS n_cases, count(t.confinement_months) AS n_confined, count(t.discharge) AS n_discharged,
  quantile_cont(CAST(t.confinement_months AS DOUBLE), 0.25) AS p25_months,
  quantile_cont(CAST(t.confinement_months AS DOUBLE), 0.5) AS median_months,
  quantile_cont(CAST(t.confinement_months AS DOUBLE), 0.75) AS p75_months
FROM charged JOIN sentence_terms t USING (fk_id) GROUP BY article, case_type
