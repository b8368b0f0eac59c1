-- Cases per base at the latest pull, by status.
WITH c AS (
  SELECT base_code, CASE WHEN trial_completion_date IS NOT NULL THEN 'completed'
              WHEN scheduled_trial_start_date IS NOT NULL THEN 'scheduled' ELSE 'pending' END AS status
  FROM case_loads WHERE updated_at = (SELECT max(updated_at) FROM case_loads))
SELECT base_code, count(*) AS n_cases, count_if(status = 'pending') AS n_pending,
       count_if(status = 'scheduled') AS n_scheduled, count_if(status = 'completed') AS n_completed
FROM c GROUP BY base_code
