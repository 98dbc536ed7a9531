-- An expression: the type of circuit_id.
CASE WHEN regexp_matches(lower(circuit_id), 'street|harbour') THEN 'street'
     WHEN contains(lower(circuit_id), 'park') THEN 'mixed' ELSE 'permanent' END
