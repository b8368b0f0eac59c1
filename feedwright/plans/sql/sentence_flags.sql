-- Nine punishment flags of every case row by fixed substrings.
SELECT fk_id,
       coalesce(contains(sentence, 'Acquitted'), false) AS acquitted,
       coalesce(contains(sentence, 'Confinement') OR contains(sentence, 'confinement'), false) AS confinement,
       coalesce(contains(sentence, 'Discharge') OR contains(sentence, 'BCD') OR contains(sentence, 'DD') OR contains(sentence, 'DIS'), false) AS discharge,
       coalesce(contains(sentence, 'Forfeiture') OR contains(sentence, 'forfeitures') OR contains(sentence, 'Fine'), false) AS forefeiture,
       coalesce(contains(sentence, 'labor'), false) AS labor,
       coalesce(contains(sentence, 'Red') OR contains(sentence, 'Reduction'), false) AS reduction,
       coalesce(contains(sentence, 'Reprimand'), false) AS reprimand,
       coalesce(contains(sentence, 'No Trial Set'), false) AS no_trial_set,
       coalesce(contains(sentence, 'restriction'), false) AS restriction
FROM case_loads
