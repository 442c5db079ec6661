SELECT registry_id, ordinal, city, lat AS latitude, lon AS longitude,
       array_to_string(
           list_filter(series, lambda one, seat: one <> '' AND list_position(series, one) = seat), ','
       ) AS hourly,
       time_zone
FROM location_registry
JOIN (
    SELECT registry_id, time_zone,
           list_transform(
               string_split(hourly_params, ','),
               lambda one: regexp_replace(one, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g')
           ) || ['temperature_2m', 'relative_humidity_2m', 'precipitation', 'dew_point_2m',
                 'shortwave_radiation', 'wind_speed_10m', 'vapour_pressure_deficit',
                 'et0_fao_evapotranspiration'] AS series
    FROM registry_configs
) USING (registry_id)
