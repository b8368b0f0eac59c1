-- Days on which a person has trials at several bases, at the latest pull.
WITH t AS (
  SELECT fk_id, base_code,
         TRY_CAST(CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN s END AS DATE) AS a,
         TRY_CAST(CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN e END AS DATE) AS b
  FROM (SELECT fk_id, base_code,
               regexp_replace(scheduled_trial_start_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3-\1-\2') AS s,
               regexp_replace(scheduled_trial_end_date, '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', '\3-\1-\2') AS e
        FROM case_loads WHERE trial_completion_date IS NULL AND updated_at = (SELECT max(updated_at) FROM case_loads))
),
d AS (SELECT fk_id, base_code, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS trial_date FROM t WHERE a <= b),
p AS (SELECT case_id, regexp_replace(unnest(string_split(name, ',')), '^\s+|\s+$', '', 'g') AS person
      FROM case_personnel_loads WHERE name IS NOT NULL)
SELECT person, trial_date, count(DISTINCT fk_id) AS n_trials, list_sort(list(DISTINCT base_code)) AS base_codes
FROM d JOIN p ON p.case_id = d.fk_id WHERE person <> ''
GROUP BY person, trial_date HAVING count(DISTINCT base_code) > 1
