-- One row per race object of a readable document.
SELECT dataset, season, round,
       unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
                   WHEN json_exists(doc, '$.MRData') THEN json_extract(doc, '$.MRData.RaceTable.Races[*]')
                   ELSE [doc] END) AS race
FROM ${_race_files}
WHERE doc IS NOT NULL
