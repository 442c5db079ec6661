SELECT id AS bronze_record_id, city, series AS variable, (seat - 1)::INTEGER AS hour_index,
       time_text::TIMESTAMP AS record_time,
       CASE WHEN isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS variable_value
FROM (
    SELECT id, city, series, generate_subscripts(times, 1) AS seat, unnest(times) AS time_text,
           unnest(json_extract_string(content, '$[*]')) AS cell
    FROM payload_series
    WHERE json_type(content) = 'ARRAY'
      AND series NOT IN ('temperature_2m', 'relative_humidity_2m', 'precipitation', 'dew_point_2m',
                         'shortwave_radiation', 'wind_speed_10m', 'vapour_pressure_deficit',
                         'et0_fao_evapotranspiration')
)
WHERE seat IS NOT NULL
