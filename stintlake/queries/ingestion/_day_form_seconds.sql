-- An expression: the seconds in raw_value if that is a printed duration.
CASE WHEN regexp_full_match(raw_value, '-?[0-9]+ days \+?[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
     THEN split_part(raw_value, ' ', 1)::DOUBLE * 86400
          + right(split_part(raw_value, ':', 1), 2)::DOUBLE * 3600
          + split_part(raw_value, ':', 2)::DOUBLE * 60
          + split_part(raw_value, ':', 3)::DOUBLE END
