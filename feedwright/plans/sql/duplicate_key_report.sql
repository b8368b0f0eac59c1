-- Surrogate keys occurring more than once within one pull of each raw table.
WITH b AS (SELECT 'bases' AS table_name, updated_at, md5(coalesce(base_name,'None') || coalesce(base,'None')) AS primary_key,
                  to_json(struct_pack(base, base_name, state_abv, state, phone_number)) AS r FROM base_loads),
c AS (SELECT 'charge_codes', updated_at, md5(coalesce(definition,'None') || coalesce(article,'None') || coalesce(code,'None')),
             to_json(struct_pack(code, article, definition)) FROM charge_code_loads),
k AS (SELECT 'cases', updated_at, md5(coalesce(fk_id,'None')),
             to_json(struct_pack(fk_id, rank_abbrv, rank_title, rank_order, base_code, name_first, name_last, case_type,
                     scheduled_trial_start_date, scheduled_trial_end_date, estimated_trial_days, tr140a_url,
                     trial_completion_date, verdict, forum, sentence, other_attrs)) FROM case_loads),
cc AS (SELECT 'case_charges', updated_at, md5(coalesce(code,'None') || coalesce(case_id,'None')),
              to_json(struct_pack(case_id, code, prefix)) FROM case_charge_loads),
cp AS (SELECT 'case_personnel', updated_at, md5(coalesce(name,'None') || coalesce(title,'None') || coalesce(list_order,'None') || coalesce(case_id,'None')),
              to_json(struct_pack(case_id, list_order, title, name)) FROM case_personnel_loads),
allrows AS (SELECT * FROM b UNION ALL SELECT * FROM c UNION ALL SELECT * FROM k UNION ALL SELECT * FROM cc UNION ALL SELECT * FROM cp)
SELECT table_name, updated_at, primary_key, count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM allrows GROUP BY table_name, updated_at, primary_key HAVING count(*) > 1
