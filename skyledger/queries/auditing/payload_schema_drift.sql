SELECT ingestion_time::DATE AS ingestion_date, series,
       CASE WHEN json_type(units -> series) = 'VARCHAR' THEN units ->> series END AS unit,
       series IN ('temperature_2m', 'relative_humidity_2m', 'precipitation', 'dew_point_2m',
                  'shortwave_radiation', 'wind_speed_10m', 'vapour_pressure_deficit',
                  'et0_fao_evapotranspiration') AS modelled,
       count(*) AS payloads,
       count(*) FILTER (json_type(content) IS DISTINCT FROM 'ARRAY') AS not_array,
       count(*) FILTER (json_type(content) = 'ARRAY' AND json_array_length(content) < len(times)) AS too_short,
       count(*) FILTER (json_array_length(content) > len(times)) AS too_long
FROM payload_series
GROUP BY 1, 2, 3
