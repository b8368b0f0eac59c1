-- Case charges whose case_id equals the fk_id of no case row.
SELECT case_id, code, prefix, updated_at FROM case_charge_loads c
WHERE NOT EXISTS (SELECT 1 FROM case_loads k WHERE k.fk_id = c.case_id)
