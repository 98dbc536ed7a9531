SELECT race_id, errors = '' AS is_valid, errors
FROM (
    SELECT race_id, concat_ws(',',
        if(race_id > 0, NULL, 'race_id'),
        if(year BETWEEN 1950 AND 2024, NULL, 'year'),
        if(round BETWEEN 1 AND 25, NULL, 'round'),
        if(circuit_id <> '', NULL, 'circuit_id'),
        if(race_name <> '', NULL, 'race_name'),
        if(${_date_year} IS NOT NULL, NULL, 'race_date')) AS errors
    FROM (SELECT *, race_date AS date_text FROM races)
)
