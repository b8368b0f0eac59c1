-- Open cases naming each judge and counsel at the last run of every pull day.
WITH c AS (
  SELECT fk_id, CAST(updated_at AS DATE) AS pull_date FROM case_loads
  WHERE trial_completion_date IS NULL
    AND updated_at IN (SELECT max(updated_at) FROM case_loads GROUP BY CAST(updated_at AS DATE))
),
f AS (SELECT regexp_replace(replace(title, ':', ''), '^\s+|\s+$', '', 'g') AS role, case_id,
             regexp_replace(unnest(string_split(name, ',')), '^\s+|\s+$', '', 'g') AS person
      FROM case_personnel_loads WHERE name IS NOT NULL AND (title ILIKE '%judge%' OR title ILIKE '%counsel%'))
SELECT pull_date, role, person, count(DISTINCT fk_id) AS n_open_cases
FROM f JOIN c ON f.case_id = c.fk_id WHERE person <> '' GROUP BY pull_date, role, person
