-- Pending-case mart from the most recent case and case-charge pull only.
WITH cases AS (SELECT * FROM case_loads WHERE updated_at = (SELECT max(updated_at) FROM case_loads)),
charges AS (SELECT * FROM case_charge_loads WHERE updated_at = (SELECT max(updated_at) FROM case_charge_loads)),
bk AS (SELECT *, md5(coalesce(base_name, 'None') || coalesce(base, 'None')) AS primary_key FROM base_loads),
bases AS (SELECT * FROM (SELECT *, max(updated_at) OVER (PARTITION BY primary_key) AS latest FROM bk)
          WHERE updated_at = latest AND primary_key NOT IN ('c561c9ff3fd6a4b0da8774d4bf24ba59')),
kk AS (SELECT *, md5(coalesce(definition, 'None') || coalesce(article, 'None') || coalesce(code, 'None')) AS primary_key FROM charge_code_loads),
codes AS (SELECT code, regexp_replace(article, '[^0-9]', '', 'g') AS article, regexp_replace(article, '[0-9]', '', 'g') AS article_suffix,
                 definition AS detail
          FROM (SELECT *, max(updated_at) OVER (PARTITION BY primary_key) AS latest FROM kk) WHERE updated_at = latest),
ck AS (SELECT *, md5(coalesce(code, 'None') || coalesce(case_id, 'None')) AS primary_key FROM charges),
cwa AS (SELECT c.primary_key, c.case_id, c.prefix, k.code, k.article, k.article_suffix, k.detail, c.updated_at
        FROM (SELECT * FROM (SELECT *, max(updated_at) OVER (PARTITION BY primary_key) AS latest FROM ck) WHERE updated_at = latest) c
        LEFT JOIN codes k ON c.code = k.code),
act AS (SELECT * FROM (SELECT *, md5(coalesce(fk_id, 'None')) AS primary_key FROM cases)
        WHERE tr140a_url IS NULL AND trial_completion_date IS NULL AND verdict IS NULL AND forum IS NULL
          AND sentence IS NULL AND rank_abbrv IS NOT NULL),
awb AS (SELECT a.fk_id AS foreign_key, 'active' AS case_status,
               CASE WHEN rank_abbrv IN ('AB','Amn','A1C','SrA','Sgt','SSgt','TSgt','MSgt','SMSgt','CMSgt','Spc3') THEN 'enlisted'
                    WHEN rank_abbrv IN ('2d Lt','1st Lt','1st Lt (E)','Capt','Capt (E)','Maj','Lt Col','Col','Maj Gen') THEN 'officer'
                    WHEN rank_abbrv IN ('AFC1','AFC2','AFC3','AFC4') THEN 'cadet' ELSE 'unassigned' END AS rank_type,
               a.rank_abbrv AS rank_abv, a.name_first AS first_name, a.name_last AS last_name, a.case_type,
               b.base_name, b.state, b.state_abv, CAST(a.estimated_trial_days AS INTEGER) AS estimated_trial_days,
               a.scheduled_trial_start_date AS schd_trial_start_date, a.scheduled_trial_end_date AS schd_trial_end_date
        FROM act a LEFT JOIN bases b ON a.base_code = b.base)
SELECT ch.primary_key, ch.case_id, ch.prefix, ch.code, ch.article, ch.article_suffix, ch.detail,
       c.case_status, c.rank_type, c.rank_abv, c.first_name, c.last_name, c.case_type, c.base_name, c.state,
       c.state_abv, c.estimated_trial_days, c.schd_trial_start_date, c.schd_trial_end_date, ch.updated_at
FROM awb c LEFT JOIN cwa ch ON ch.case_id = c.foreign_key
