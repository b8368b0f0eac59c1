-- Rank class of every case row by exact abbreviation.
SELECT fk_id, rank_abbrv,
       CASE WHEN rank_abbrv IN ('AB','Amn','A1C','SrA','Sgt','SSgt','TSgt','MSgt','SMSgt','CMSgt','Spc3') THEN 'enlisted'
            WHEN rank_abbrv IN ('2d Lt','1st Lt','1st Lt (E)','Capt','Capt (E)','Maj','Lt Col','Col','Maj Gen') THEN 'officer'
            WHEN rank_abbrv IN ('AFC1','AFC2','AFC3','AFC4') THEN 'cadet'
            ELSE 'unassigned' END AS rank_type
FROM case_loads
