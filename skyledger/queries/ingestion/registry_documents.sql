-- DuckDB accepts NaN, Infinity and trailing commas, so those are looked for outside the strings.
SELECT *,
       CASE WHEN json_valid(cities_json) AND NOT regexp_matches(
           regexp_replace(cities_json, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
       ) THEN cities_json END AS document
FROM registry_configs
