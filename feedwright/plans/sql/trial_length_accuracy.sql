-- uses: case_identity
-- Errors of estimated trial days against the planned and the actual span, per case type.
WITH c AS (
  SELECT i.case_key, l.fk_id, l.updated_at, l.case_type,
         TRY_CAST(nullif(regexp_extract(estimated_trial_days, '^ *([0-9]{1,9}) *$', 1), '') AS INTEGER) AS estimate,
         TRY_CAST(regexp_extract(regexp_replace(scheduled_trial_start_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3-\1-\2'),
                                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS a,
         TRY_CAST(regexp_extract(regexp_replace(scheduled_trial_end_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3-\1-\2'),
                                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS b,
         TRY_CAST(regexp_extract(regexp_replace(trial_completion_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3-\1-\2'),
                                 '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS done
  FROM case_loads l JOIN case_identity i USING (fk_id)
),
p AS (SELECT * FROM c WHERE estimate IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY updated_at DESC, fk_id) = 1),
e AS (SELECT case_key, done FROM c QUALIFY row_number() OVER (PARTITION BY case_key ORDER BY updated_at DESC, fk_id) = 1)
SELECT p.case_type, count(*) AS n_cases, avg(b - a + 1 - estimate) AS mean_span_error,
       avg(abs(b - a + 1 - estimate)) AS mean_abs_span_error, count(e.done) AS n_completed,
       avg(e.done - a + 1 - estimate) AS mean_completion_error, avg(abs(e.done - a + 1 - estimate)) AS mean_abs_completion_error
FROM p JOIN e USING (case_key) GROUP BY p.case_type
