-- uses: stg_bases
-- Case rows whose base code matches no current base, per base code.
SELECT base_code, count(*) AS n_rows, count(DISTINCT updated_at) AS n_pulls
FROM case_loads c WHERE NOT EXISTS (SELECT 1 FROM stg_bases b WHERE b.base = c.base_code)
GROUP BY base_code
