-- uses: stg_case_charges, stg_charge_codes
-- Current case charges whose code matches no current charge code, per code.
SELECT code, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases
FROM stg_case_charges c WHERE NOT EXISTS (SELECT 1 FROM stg_charge_codes k WHERE k.code = c.code)
GROUP BY code
