-- Every session lap with its four slice labels.
SELECT *, ${_era} AS era,
       CASE WHEN regexp_matches(lower(team), 'velmora|kestrane|oru[ _-]tane') THEN 'top'
            WHEN regexp_matches(lower(team), 'brindlow|tavik|sol[ _-]maren|quillorn') THEN 'mid'
            ELSE 'backmarker' END AS team_tier,
       ${_circuit_type} AS circuit_type, ${_weather} AS weather
FROM session_laps
