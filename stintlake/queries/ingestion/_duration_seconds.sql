-- An expression: the seconds in raw_value if that is a printed duration or a decimal number.
coalesce(${_day_form_seconds}, try_cast(regexp_extract(raw_value, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE))
