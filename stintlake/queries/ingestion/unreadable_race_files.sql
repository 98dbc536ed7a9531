SELECT file_path, dataset, season, round FROM ${_race_files} WHERE doc IS NULL
