-- Stable case key from normalised last name, first name and base code.
SELECT fk_id,
       md5(lower(trim(nfc_normalize(coalesce(name_last, '')))) || '|' || lower(trim(nfc_normalize(coalesce(name_first, ''))))
           || '|' || lower(trim(nfc_normalize(coalesce(base_code, ''))))) AS case_key,
       CAST(updated_at AS DATE) AS pull_date
FROM case_loads
