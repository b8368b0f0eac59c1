-- uses: case_identity
-- Case moves between statuses from one pull day to the next (absent included).
WITH c AS (SELECT c.*, i.case_key, CAST(c.updated_at AS DATE) AS d FROM case_loads c JOIN case_identity i USING (fk_id)),
runs AS (SELECT * FROM c WHERE updated_at = (SELECT max(updated_at) FROM c c2 WHERE c2.d = c.d)),
per_day AS (SELECT case_key, d, max(CASE WHEN trial_completion_date IS NOT NULL THEN 3
                                        WHEN scheduled_trial_start_date IS NOT NULL THEN 2 ELSE 1 END) AS r
            FROM runs GROUP BY case_key, d),
days AS (SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM (SELECT DISTINCT d FROM runs)),
f AS (SELECT p.case_key, days.d AS from_date, days.nd AS to_date, p.r FROM per_day p JOIN days USING (d) WHERE days.nd IS NOT NULL),
t AS (SELECT p.case_key, days.d AS from_date, days.nd AS to_date, p.r FROM per_day p JOIN days ON p.d = days.nd),
m AS (SELECT coalesce(f.from_date, t.from_date) AS from_date, coalesce(f.to_date, t.to_date) AS to_date,
             coalesce(f.r, 0) AS fr, coalesce(t.r, 0) AS tr
      FROM f FULL OUTER JOIN t ON f.case_key = t.case_key AND f.from_date = t.from_date)
SELECT from_date, to_date,
       CASE fr WHEN 3 THEN 'completed' WHEN 2 THEN 'scheduled' WHEN 1 THEN 'pending' ELSE 'absent' END AS from_status,
       CASE tr WHEN 3 THEN 'completed' WHEN 2 THEN 'scheduled' WHEN 1 THEN 'pending' ELSE 'absent' END AS to_status,
       count(*) AS n_cases
FROM m GROUP BY ALL
