-- One row per distinct key of a registry, at its first position and with its last value.
SELECT registry_id, (row_number() OVER (PARTITION BY registry_id ORDER BY seat) - 1)::INTEGER AS ordinal, city,
       CASE WHEN isfinite(lat) THEN lat END AS lat,
       CASE WHEN isfinite(lon) THEN lon END AS lon
FROM (
    SELECT registry_id, member.key AS city, min(member.id) AS seat,
           TRY_CAST(arg_max_null(member.value, member.id) ->> '$.lat' AS DOUBLE) AS lat,
           TRY_CAST(arg_max_null(member.value, member.id) ->> '$.lon' AS DOUBLE) AS lon
    FROM registry_documents, json_each(CASE WHEN json_type(document) = 'OBJECT' THEN document END) member
    GROUP BY 1, 2
)
