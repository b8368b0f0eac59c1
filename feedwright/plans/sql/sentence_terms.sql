-- Amounts and kinds of punishment in each sentence text.
WITH plain AS (
  SELECT fk_id, lower(regexp_replace(regexp_replace(sentence, '[\s\p{Z}]+', ' ', 'g'), '[\p{Pd}\x{2212}]', '-', 'g')) AS s
  FROM case_loads WHERE sentence IS NOT NULL),
found AS (
  SELECT fk_id, s,
    list_filter(regexp_extract_all(s, '\b(?:without )?confinement for [0-9,]+ (?:month|year)s?\b'), lambda x: NOT starts_with(x, 'without')) AS confined,
    regexp_extract_all(s, '\bhard labor\b[^,;]*?\bfor ([0-9,]+) days?\b', 1) AS labor,
    regexp_extract_all(s, '\brestriction\b[^,;]*?\bfor ([0-9,]+) days?\b', 1) AS restricted,
    regexp_extract_all(s, '\bforfeiture of \$[0-9,]+ pay per month for [0-9,]+ months?\b') AS forfeited,
    regexp_extract_all(s, '\bfine of \$([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)\b', 1) AS fined,
    regexp_extract(s, '\b(dishonorable discharge|dd|bad-conduct discharge|bcd|dismissal|dis)\b', 1) AS kind,
    regexp_extract(s, '\b(?:reduction|red) to e-([0-9]+)\b', 1) AS grade
  FROM plain)
SELECT fk_id,
  CAST(list_sum(list_transform(confined, lambda x: CAST(replace(regexp_extract(x, '[0-9,]+'), ',', '') AS BIGINT)
    * CASE WHEN contains(x, 'year') THEN 12 ELSE 1 END)) AS BIGINT) AS confinement_months,
  CAST(list_sum(list_transform(labor, lambda x: CAST(replace(x, ',', '') AS BIGINT))) AS BIGINT) AS labor_days,
  CAST(list_sum(list_transform(restricted, lambda x: CAST(replace(x, ',', '') AS BIGINT))) AS BIGINT) AS restriction_days,
  CAST(list_sum(list_transform(forfeited, lambda x: CAST(replace(regexp_extract(x, '\$([0-9,]+)', 1), ',', '') AS BIGINT)
    * CAST(replace(regexp_extract(x, 'for ([0-9,]+)', 1), ',', '') AS BIGINT))) AS BIGINT) AS forfeited_dollars,
  CAST(list_sum(list_transform(fined, lambda x: CAST(replace(x, ',', '') AS BIGINT))) AS BIGINT) AS fined_dollars,
  CASE WHEN kind IN ('dishonorable discharge', 'dd') THEN 'dishonorable' WHEN kind IN ('bad-conduct discharge', 'bcd') THEN 'bad-conduct'
       WHEN kind IN ('dismissal', 'dis') THEN 'dismissal' END AS discharge,
  CASE WHEN grade <> '' THEN 'E-' || grade END AS reduced_to
FROM found
