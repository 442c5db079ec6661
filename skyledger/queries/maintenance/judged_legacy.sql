SELECT *,
       CASE WHEN city IS NULL OR raw_json IS NULL OR ingestion_time IS NULL OR created_at IS NULL
                THEN 'missing_field'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.hourly.time') <> 'ARRAY' THEN 'time_not_array'
            WHEN len(list_filter(times, lambda cell: cell IS NOT NULL AND NOT (
                regexp_full_match(cell, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL
            ))) > 0 THEN 'bad_time'
            WHEN len(list_filter(
                flatten(list_transform(measures, lambda series: json_extract_string(series, '$[*]')[:len(times)])),
                lambda cell: NOT regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            )) > 0 THEN 'bad_measure'
            ELSE 'ok' END AS verdict
FROM (
    SELECT *, json_extract_string(document, '$.hourly.time[*]') AS times,
           json_extract(document, [
               '$.hourly.temperature_2m', '$.hourly.relative_humidity_2m', '$.hourly.precipitation',
               '$.hourly.dew_point_2m', '$.hourly.shortwave_radiation', '$.hourly.wind_speed_10m',
               '$.hourly.vapour_pressure_deficit', '$.hourly.et0_fao_evapotranspiration'
           ]) AS measures
    FROM legacy_documents
)
