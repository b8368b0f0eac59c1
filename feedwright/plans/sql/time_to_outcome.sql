-- uses: case_identity, case_lifecycle
-- Share of cases undecided after each number of days, per case type.
WITH k AS (SELECT i.case_key, arg_min(struct_pack(t := c.case_type), (c.updated_at, c.fk_id)).t AS case_type
           FROM case_loads c JOIN case_identity i USING (fk_id) GROUP BY i.case_key),
d AS (SELECT case_type, first_completed IS NOT NULL AS completed,
             CAST(coalesce(first_completed, last_seen) AS DATE) - CAST(first_seen AS DATE) AS days
      FROM case_lifecycle JOIN k USING (case_key)
      WHERE CAST(first_seen AS DATE) > (SELECT min(CAST(updated_at AS DATE)) FROM case_loads)),
n AS (SELECT a.case_type, a.days,
             (SELECT count(*) FROM d b WHERE b.case_type IS NOT DISTINCT FROM a.case_type AND b.days >= a.days) AS n_at_risk,
             count(*) AS n_completed
      FROM d a WHERE a.completed GROUP BY a.case_type, a.days)
SELECT case_type, CAST(days AS INTEGER) AS days, n_at_risk, n_completed,
       product(1 - n_completed / n_at_risk) OVER (PARTITION BY case_type ORDER BY days) AS share_undecided
FROM n
