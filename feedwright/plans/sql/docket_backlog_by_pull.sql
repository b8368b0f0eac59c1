-- Docket size per pull by status and by mart membership.
WITH c AS (
  SELECT updated_at,
         CASE WHEN trial_completion_date IS NOT NULL THEN 'completed'
              WHEN scheduled_trial_start_date IS NOT NULL THEN 'scheduled' ELSE 'pending' END AS status,
         (tr140a_url IS NULL AND trial_completion_date IS NULL AND verdict IS NULL AND forum IS NULL
          AND sentence IS NULL AND rank_abbrv IS NOT NULL) AS act,
         (scheduled_trial_start_date IS NULL) AS ina
  FROM case_loads)
SELECT updated_at, count(*) AS n_rows, count_if(status = 'pending') AS n_pending,
       count_if(status = 'scheduled') AS n_scheduled, count_if(status = 'completed') AS n_completed,
       count_if(act) AS n_active, count_if(ina) AS n_inactive, count_if(act AND ina) AS n_both,
       count_if(NOT act AND NOT ina) AS n_neither
FROM c GROUP BY updated_at
