-- uses: case_identity
-- Per case: first and last pull, first scheduling and result, pull days and rows.
SELECT i.case_key, min(c.updated_at) AS first_seen, max(c.updated_at) AS last_seen,
       min(c.updated_at) FILTER (WHERE c.scheduled_trial_start_date IS NOT NULL) AS first_scheduled,
       min(c.updated_at) FILTER (WHERE c.trial_completion_date IS NOT NULL) AS first_completed,
       count(DISTINCT CAST(c.updated_at AS DATE)) AS n_pull_days, count(*) AS n_rows
FROM case_loads c JOIN case_identity i USING (fk_id) GROUP BY i.case_key
