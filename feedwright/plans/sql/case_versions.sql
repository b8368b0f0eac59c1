-- uses: case_identity
-- Unbroken runs of pulls in which a case had the same schedule, outcome and charges.
WITH g AS (SELECT case_id AS fk_id, list_sort(list(DISTINCT code)) AS codes
           FROM case_charge_loads WHERE code IS NOT NULL GROUP BY case_id),
p AS (SELECT updated_at, row_number() OVER (ORDER BY updated_at) AS n, lead(updated_at) OVER (ORDER BY updated_at) AS next
      FROM (SELECT DISTINCT updated_at FROM case_loads)),
c AS (SELECT DISTINCT struct_pack(
             case_key := i.case_key, case_type := l.case_type, scheduled_trial_start_date := l.scheduled_trial_start_date,
             scheduled_trial_end_date := l.scheduled_trial_end_date, estimated_trial_days := l.estimated_trial_days,
             trial_completion_date := l.trial_completion_date, verdict := l.verdict, forum := l.forum,
             sentence := l.sentence, codes := coalesce(g.codes, CAST([] AS VARCHAR[]))) AS content, l.updated_at
      FROM case_loads l JOIN case_identity i USING (fk_id) LEFT JOIN g USING (fk_id)),
r AS (SELECT content, n, p.updated_at, next, n - row_number() OVER (PARTITION BY content ORDER BY n) AS run
      FROM c JOIN p USING (updated_at))
SELECT content.case_key, content.case_type, content.scheduled_trial_start_date, content.scheduled_trial_end_date,
       content.estimated_trial_days, content.trial_completion_date, content.verdict, content.forum, content.sentence,
       content.codes, min(updated_at) AS valid_from, arg_max(struct_pack(t := next), n).t AS valid_to
FROM r GROUP BY content, run
