-- uses: stg_bases
-- Cases of every case pull per state of their base, by status.
WITH c AS (
  SELECT updated_at, base_code,
         CASE WHEN trial_completion_date IS NOT NULL THEN 'completed'
              WHEN scheduled_trial_start_date IS NOT NULL THEN 'scheduled' ELSE 'pending' END AS status
  FROM case_loads
),
s AS (SELECT DISTINCT base, state FROM stg_bases)
SELECT c.updated_at, s.state, count(*) AS n_cases, count_if(c.status = 'pending') AS n_pending,
       count_if(c.status = 'scheduled') AS n_scheduled, count_if(c.status = 'completed') AS n_completed
FROM c LEFT JOIN s ON c.base_code = s.base
GROUP BY c.updated_at, s.state
