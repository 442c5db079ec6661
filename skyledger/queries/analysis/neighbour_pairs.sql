-- Every pair of cities at most 50 km apart, by the haversine formula.
WITH places AS (
    SELECT city, TRY_CAST(json_extract(raw_json, '$.latitude')::VARCHAR AS DOUBLE) AS lat,
           TRY_CAST(json_extract(raw_json, '$.longitude')::VARCHAR AS DOUBLE) AS lon
    FROM payloads
    WHERE id IN (SELECT bronze_record_id FROM ingestion_run_ranks WHERE is_current)
      AND abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT a.city, b.city AS neighbour
FROM places a
JOIN places b ON a.city <> b.city
WHERE 2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(a.lat - b.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)
))) <= 50
