WITH cells AS (
    SELECT race_id, driver_id, lap_number, split, unnest(range(12)) AS place,
           unnest([lap_time_ms, tire_age_laps, gap_to_car_ahead_ms, gap_to_leader_ms, position, lap_time_delta,
                   compound_soft, compound_medium, compound_hard, circuit_id_enc, year, lap_number]) AS input
    FROM ${_split_laps}
), fitted AS (
    SELECT place, avg(input) AS mean, nullif(stddev_samp(input), 0) AS deviation FROM cells WHERE split = 'train' GROUP BY place
), scaled AS (
    SELECT race_id, driver_id, lap_number, split,
           list(coalesce((input - coalesce(mean, 0)) / coalesce(deviation, 1), 0) ORDER BY place) AS z
    FROM cells LEFT JOIN fitted USING (place) GROUP BY ALL
)
SELECT race_id, driver_id, lap_number, split, z[1] AS z_lap_time_ms, z[2] AS z_tire_age_laps,
       z[3] AS z_gap_to_car_ahead_ms, z[4] AS z_gap_to_leader_ms, z[5] AS z_position, z[6] AS z_lap_time_delta,
       z[7] AS z_compound_soft, z[8] AS z_compound_medium, z[9] AS z_compound_hard,
       z[10] AS z_circuit_id_enc, z[11] AS z_year, z[12] AS z_lap_number
FROM scaled
