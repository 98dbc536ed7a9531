-- An expression: the year of date_text if that is a real ISO date, with or without a time.
CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?')
     THEN nullif(year(try_cast(date_text[1:10] AS DATE)), 0) END
