-- An expression: the era of season.
CASE WHEN season < 2010 THEN 'pre-2010 (NA)' WHEN season <= 2013 THEN '2010-2013 (V8 KERS)' ELSE '2014+ (hybrid)' END
