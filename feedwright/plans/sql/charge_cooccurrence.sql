-- Pairs of distinct charge codes in the same case at the latest pull.
WITH c AS (SELECT DISTINCT case_id, code FROM case_charge_loads
           WHERE updated_at = (SELECT max(updated_at) FROM case_charge_loads) AND code IS NOT NULL)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_cases
FROM c a JOIN c b ON a.case_id = b.case_id AND a.code < b.code GROUP BY a.code, b.code
