-- Cases at the latest pull naming each person under each role.
WITH p AS (SELECT * FROM case_personnel_loads WHERE updated_at = (SELECT max(updated_at) FROM case_personnel_loads)),
f AS (SELECT regexp_replace(replace(title, ':', ''), '^\s+|\s+$', '', 'g') AS role, case_id,
             regexp_replace(unnest(string_split(name, ',')), '^\s+|\s+$', '', 'g') AS person
      FROM p WHERE name IS NOT NULL)
SELECT role, person, count(DISTINCT case_id) AS n_cases FROM f WHERE person <> '' GROUP BY role, person
