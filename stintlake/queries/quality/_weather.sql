-- An expression: the weather that rainfall stands for.
CASE WHEN lower(rainfall) = 'true'
       OR try_cast(regexp_extract(rainfall, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE) <> 0 THEN 'wet' ELSE 'dry' END
