-- DuckDB accepts NaN, Infinity and trailing commas, so those are looked for outside the strings.
SELECT *,
       CASE WHEN json_valid(raw_json) AND NOT regexp_matches(
           regexp_replace(raw_json, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
       ) THEN raw_json END AS document
FROM legacy_payloads
