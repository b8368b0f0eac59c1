-- uses: stg_bases, stg_charge_codes
-- Lookup codes with more than one current row.
SELECT 'bases' AS table_name, base AS code, count(*) AS n_current, list_sort(list(DISTINCT base_name)) AS variants
FROM stg_bases GROUP BY base HAVING count(*) > 1
UNION ALL
SELECT 'charge_codes', code, count(*), list_sort(list(DISTINCT detail)) FROM stg_charge_codes GROUP BY code HAVING count(*) > 1
