-- needs:
SELECT plan_id, count(DISTINCT plan_name) AS names,
  count(DISTINCT regexp_replace(plan_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS trimmed_names
FROM marketing WHERE plan_name IS NOT NULL GROUP BY plan_id HAVING count(DISTINCT plan_name) >= 2
