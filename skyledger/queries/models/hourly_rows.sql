-- One row per payload and position of its time axis, with the measures as exact decimals.
SELECT id AS bronze_record_id, city, ingestion_time, created_at, seat,
       cells[1]::TIMESTAMP AS record_time,
       cells[2]::DECIMAL(18, 6) AS temperature_2m,
       cells[3]::DECIMAL(18, 6) AS relative_humidity_2m,
       cells[4]::DECIMAL(18, 6) AS precipitation,
       cells[5]::DECIMAL(18, 6) AS dew_point_2m,
       cells[6]::DECIMAL(18, 6) AS shortwave_radiation,
       cells[7]::DECIMAL(18, 6) AS wind_speed_10m,
       cells[8]::DECIMAL(18, 6) AS vapour_pressure_deficit,
       cells[9]::DECIMAL(18, 6) AS et0_fao_evapotranspiration
FROM (
    SELECT id, city, ingestion_time, created_at, generate_subscripts(s[1], 1) AS seat,
           unnest(list_zip(s[1], s[2], s[3], s[4], s[5], s[6], s[7], s[8], s[9])) AS cells
    FROM (
        SELECT *, list_transform(
            json_extract(raw_json, [
                '$.hourly.time', '$.hourly.temperature_2m', '$.hourly.relative_humidity_2m',
                '$.hourly.precipitation', '$.hourly.dew_point_2m', '$.hourly.shortwave_radiation',
                '$.hourly.wind_speed_10m', '$.hourly.vapour_pressure_deficit',
                '$.hourly.et0_fao_evapotranspiration'
            ]),
            lambda series: json_extract_string(series, '$[*]')
        ) AS s
        FROM payloads
    )
)
WHERE seat IS NOT NULL
