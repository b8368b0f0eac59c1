-- Estimated trial days per base for pending cases at the latest pull.
WITH c AS (
  SELECT base_code, CAST(estimated_trial_days AS INTEGER) AS d FROM case_loads
  WHERE updated_at = (SELECT max(updated_at) FROM case_loads)
    AND tr140a_url IS NULL AND trial_completion_date IS NULL AND verdict IS NULL AND forum IS NULL
    AND sentence IS NULL AND rank_abbrv IS NOT NULL)
SELECT base_code, count(*) AS n_cases, count(d) AS n_with_days, min(d) AS min_days, max(d) AS max_days,
       avg(d) AS avg_days
FROM c GROUP BY base_code
