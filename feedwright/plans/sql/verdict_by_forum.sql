-- Concluded cases by forum and verdict at the latest pull.
SELECT forum, verdict, count(*) AS n_cases FROM case_loads
WHERE updated_at = (SELECT max(updated_at) FROM case_loads) AND trial_completion_date IS NOT NULL
GROUP BY forum, verdict
