-- uses: stg_charge_codes
-- Case charges of the latest pull per article number of their code.
WITH ch AS (SELECT * FROM case_charge_loads WHERE updated_at = (SELECT max(updated_at) FROM case_charge_loads)),
arts AS (SELECT DISTINCT code, article FROM stg_charge_codes)
SELECT a.article, count(*) AS n_charges, count(DISTINCT ch.case_id) AS n_cases
FROM ch LEFT JOIN arts a ON ch.code = a.code GROUP BY a.article
