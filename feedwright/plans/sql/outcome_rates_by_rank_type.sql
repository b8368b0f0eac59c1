-- uses: sentence_flags, classify_rank
-- Punishment rates per rank class among concluded cases at the latest pull.
SELECT r.rank_type, count(*) AS n_cases,
       avg(CAST(f.acquitted AS DOUBLE)) AS acquitted_rate, avg(CAST(f.confinement AS DOUBLE)) AS confinement_rate,
       avg(CAST(f.discharge AS DOUBLE)) AS discharge_rate, avg(CAST(f.forefeiture AS DOUBLE)) AS forefeiture_rate,
       avg(CAST(f.labor AS DOUBLE)) AS labor_rate, avg(CAST(f.reduction AS DOUBLE)) AS reduction_rate,
       avg(CAST(f.reprimand AS DOUBLE)) AS reprimand_rate, avg(CAST(f.no_trial_set AS DOUBLE)) AS no_trial_set_rate,
       avg(CAST(f.restriction AS DOUBLE)) AS restriction_rate
FROM case_loads c JOIN sentence_flags f USING (fk_id) JOIN classify_rank r USING (fk_id)
WHERE c.updated_at = (SELECT max(updated_at) FROM case_loads) AND c.trial_completion_date IS NOT NULL
GROUP BY r.rank_type
