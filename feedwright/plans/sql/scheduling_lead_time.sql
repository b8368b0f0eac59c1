-- uses: case_identity
-- Days from a case's first appearance to the trial start it was first given.
WITH c AS (SELECT c.*, i.case_key FROM case_loads c JOIN case_identity i USING (fk_id)),
first_seen AS (SELECT case_key, min(updated_at) AS first_seen FROM c GROUP BY case_key),
first_sched AS (SELECT case_key, arg_min(scheduled_trial_start_date, (updated_at, scheduled_trial_start_date)) AS txt
                FROM c WHERE scheduled_trial_start_date IS NOT NULL GROUP BY case_key),
parsed AS (SELECT case_key, coalesce(try_strptime(txt, '%Y-%m-%d'), try_strptime(txt, '%m/%d/%Y'))::DATE AS scheduled_start FROM first_sched)
SELECT p.case_key, f.first_seen, p.scheduled_start,
       CAST(date_diff('day', CAST(f.first_seen AS DATE), p.scheduled_start) AS INTEGER) AS lead_days
FROM parsed p JOIN first_seen f USING (case_key)
