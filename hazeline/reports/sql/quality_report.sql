SELECT
    row_number() OVER (ORDER BY table_name) AS position,
    table_name,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN string_split(replace(table_name, '.', '_/_'), '_')], ' '
    ) AS table_title,
    row_count,
    strftime(earliest_observation_time ${as_display_time}) AS earliest_observation_mt,
    strftime(latest_observation_time ${as_display_time}) AS latest_observation_mt,
    strftime(latest_ingested_at ${as_display_time}) AS latest_ingested_mt,
    missing_observation_time_count
FROM (${data_quality_summary})
