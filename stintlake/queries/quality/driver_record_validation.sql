SELECT driver_id, errors = '' AS is_valid, errors
FROM (
    SELECT driver_id, concat_ws(',',
        if(driver_id <> '', NULL, 'driver_id'),
        if(permanent_number NOT BETWEEN 1 AND 99, 'permanent_number', NULL),
        if(length(code) <> 3, 'code', NULL),
        if(given_name <> '', NULL, 'given_name'),
        if(family_name <> '', NULL, 'family_name'),
        if(${_date_year} BETWEEN 1900 AND 2025 - 16, NULL, 'date_of_birth'),
        if(nationality IS NULL, 'nationality', NULL)) AS errors
    FROM (SELECT *, date_of_birth AS date_text FROM drivers)
)
