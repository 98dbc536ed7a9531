"""A small, seeded data lake in which nearly every row is an edge case.

All names and values are synthetic, and the malformed files are intentional. The tables satisfy only the
constraints that the sources guarantee: unique ids, non-null columns, and that duplicates of a session
lap or of a message are exact copies.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from itertools import count, product
from math import inf, nan
from pathlib import Path
from random import Random

from stintlake.sources.schemas import TABLE_SCHEMAS
from tests.building import write_table

# Rounds fall on both sides of the partition boundaries and of the form window boundaries.
RACES = [
    (2009, 1),
    (2013, 2),
    (2018, 999),
    (2022, 1000),
    (2023, 4095),
    (2023, 4096),
    (2024, 1),
    (2024, 10),
    (2025, 0),
]
DRIVER_CODES = {
    "ada": "ADA",
    "Ada": "ADA",
    "bo": "BOB",
    "émile": "EMI",
    "zed ": "ZED",
    "": None,
    "𝒜": "UNI",
    "ｚ": "W",
}
DRIVER_IDS = [*DRIVER_CODES, "unlisted", None]
COMPOUNDS = [
    "SOFT",
    "SOFT",
    "MEDIUM",
    "HARD",
    "soft",
    "INTER",
    "INTERMEDIATE",
    "Inter",
    "WET",
    "Option",
    "prime",
]
EDGE_CASE_COMPOUNDS = ["SOFT ", "", "nan", "3", "UNKNOWN", None]
CIRCUITS = ["north_street", "Old-HARBOUR park", "green park", "ring", "Ring", "", None]
TEAMS = ["Velmora", "Oru-Tane Racing", "SOL MAREN", "Tavik", "other", None]
RAINFALL = [
    "True",
    "TRUE",
    "true ",
    "1",
    "1.0",
    "0",
    "0.0",
    "0.2",
    "-3",
    "1e0",
    "False",
    "",
    None,
]
EDGE_CASE_TIMES = [
    *(
        None,
        "",
        " ",
        "no time",
        "1:02:03.5",
        "1e2",
        "1,5",
        "1:",
        ":30",
        "1:-30",
        "٩٠",
        "9" * 17,
        "9" * 16 + ":00",
    ),
    *(
        " 1:30.5　",
        "\t91\n",
        "+90.0005",
        "-90.0005",
        "90.00049",
        "0",
        "1:300.25",
        "01:30",
        "0.5",
        "3600.",
    ),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2023-02-29",
    "2024-13-01",
    " 2024-01-01",
    "2024-01-01\n",
    "01/02/2024",
    "0000-01-01",
]
TIME_SUFFIXES = ["", "T10:30", " 23:59:59", "T24:00", " 10", "T10:30:00Z"]
EDGE_CASE_DURATIONS = [
    "",
    "NaT",
    "-1 days +23:58:20",
    "0 days 00:00:05",
    "12.5",
    "-3",
    " 0 days 00:00:01",
    "1 day 00:00:01",
]


class EdgeCaseLakeBuilder:
    """Generates the rows of every table from a single seeded random number generator."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, *choices: object) -> object:
        return self.random.choice(choices)

    def mostly(self, default: object, *edge_cases: object) -> object:
        """Return ``default``, or with probability 1/6 a random edge case (null if none are given)."""
        return (
            default
            if self.random.random() > 1 / 6
            else self.random.choice(edge_cases or [None])
        )

    def reading(self, low: int, high: int) -> float | None:
        return self.mostly(
            float(self.random.randint(low, high)),
            None,
            nan,
            inf,
            -inf,
            -1.0,
            high * 3.0,
        )

    def some(self, items: object, fraction: float = 0.85) -> list:
        return [item for item in items if self.random.random() < fraction]

    def with_repeats(self, rows: list) -> list:
        rows_with_duplicates = rows + self.some(rows, 0.1) + rows[:1] * 20
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def compound(self) -> str | None:
        return self.mostly(self.pick(*COMPOUNDS), *EDGE_CASE_COMPOUNDS)

    def time_text(self) -> str | None:
        return self.mostly(
            self.pick("1:30.000", "90", "1:30.450", "1:31.800", "1:55.000", "1:29.999"),
            *EDGE_CASE_TIMES,
        )

    def laps_all(self) -> list[dict]:
        keys = [
            (race, driver, lap)
            for race, driver in self.some(product(RACES[:-2] + RACES[-1:], DRIVER_IDS))
            for lap in self.some(
                range(self.pick(-1, 0, 1, 1), self.pick(1, 2, 7, 7, 7, 40))
            )
        ]
        return self.with_repeats(
            [
                {
                    "season": season,
                    "round": round_number,
                    "driver_id": driver,
                    "lap": lap,
                }
                | {
                    "position": self.mostly(
                        self.random.randint(1, 6), None, 0, -1, 100
                    ),
                    "lap_time": self.time_text(),
                }
                for (season, round_number), driver, lap in keys + self.some(keys, 0.2)
            ]
        )

    def pit_stops(self) -> list[dict]:
        return self.with_repeats(
            [
                {
                    "season": season,
                    "round": round_number,
                    "driver_id": driver,
                    "stop": self.mostly(stop),
                }
                | {
                    "lap": self.mostly(self.random.randint(0, 8), None, 99),
                    "clock_time": self.mostly("14:05:00"),
                }
                | {
                    "duration": self.mostly(
                        self.pick("22.5", "1.5", "60", "60.001", "1.499"),
                        *EDGE_CASE_TIMES,
                    )
                }
                for (season, round_number), driver in self.some(
                    product(RACES[1:], DRIVER_IDS)
                )
                for stop in range(1, self.pick(1, 2, 3, 9))
            ]
        )

    def printed(self, key: str, value: str | None) -> str | None:
        text = repr(
            {"url": None, "name": "O'Hara", key: value}
            if self.pick(True, False)
            else {key: value, "n": 1}
        )
        return self.mostly(text, None, "{}", text[:-3], "")

    def race_results(self) -> list[dict]:
        entries = self.some(product(RACES[1:], DRIVER_IDS))
        return self.with_repeats(
            [
                {
                    "season": season,
                    "round": round_number,
                    "race_name": self.pick("Trophy", "trophy", "Émile Cup", None),
                }
                | {
                    "circuit_id": self.pick(*CIRCUITS),
                    "car_number": self.mostly(7),
                    "laps": None,
                    "status": None,
                }
                | {
                    "position": self.mostly(
                        self.random.randint(1, 6), None, 0, 20, 21, -1
                    )
                }
                | {
                    "grid": self.mostly(self.random.randint(1, 6), None, 0),
                    "points": self.reading(0, 25),
                }
                | {"driver": self.printed("driverId", driver)}
                | {"constructor": self.printed("constructorId", self.pick(*TEAMS))}
                for (season, round_number), driver in entries + self.some(entries, 0.4)
            ]
        )

    def session_keys(self) -> list[dict]:
        drivers = ["ADA", "BOB", "EMI", "ZED", "ZED ", "UNI", None]
        laps_by_session = {"R": [None, *range(9)], "Q": [1, 2]}
        return [
            {
                "season": season,
                "round": round_number,
                "session_type": session,
                "driver": driver,
                "lap_number": lap,
            }
            for (season, round_number), session, driver in product(
                RACES[:1] + RACES[2:], laps_by_session, drivers
            )
            for lap in self.some(
                laps_by_session[session] if season < 2025 else [-1, 0], 0.95
            )
        ]

    def session_laps(self) -> list[dict]:
        rows = []
        for key in self.session_keys():
            lap = key["lap_number"] or 0
            lap_time = 130.0 if lap == 4 else self.pick(90.0, 90.0, 90.25, 91.5, 97.0)
            rows.append(
                key
                | {"team": self.mostly(TEAMS[len(key["driver"] or "") % 2], *TEAMS)}
                | {"circuit_id": self.mostly(CIRCUITS[key["season"] % 5], *CIRCUITS)}
                | {
                    "lap_time": self.mostly(
                        lap_time,
                        None,
                        nan,
                        inf,
                        60.0,
                        200.0,
                        199.9,
                        1e17,
                        -5.0,
                        90.0,
                        90.0,
                    )
                }
                | {f"sector{sector}_time": self.reading(20, 40) for sector in (1, 2, 3)}
                | {"stint": self.mostly(1 + lap // 4), "compound": self.compound()}
                | {"tyre_life": self.mostly(1 + lap % 4, None, 0, 50, -7)}
                | {"fresh_tyre": self.pick(True, False, None), "is_accurate": None}
                | {"track_temp": self.reading(25, 35), "air_temp": self.reading(10, 30)}
                | {"rainfall": self.pick(*RAINFALL)}
            )
        return self.with_repeats(rows)

    def telemetry_all(self) -> list[dict]:
        rows: list[dict] = [{}, {"driver": " "}, {"speed": nan}]
        for key in self.session_keys():
            # Some runs of samples cross the boundary between two time buckets of a lap.
            seconds = self.pick(0.0, 12.3, 298.9, 899.5)
            for _ in range(self.pick(1, 3, 8, 8)):
                seconds = round(seconds + self.pick(0, 0.1, 0.2, 0.3, 0.4, 0.5), 1)
                row = (
                    key
                    | {
                        "lap_seconds": self.mostly(
                            seconds, None, nan, inf, seconds + 1200, seconds, seconds
                        )
                    }
                    | {"rpm": self.reading(9000, 9002), "speed": self.reading(90, 400)}
                    | {
                        "throttle": self.reading(60, 64),
                        "n_gear": self.mostly(self.pick(3, 4, 5), None, 9, -1),
                    }
                    | {
                        "brake": self.pick(True, False, None),
                        "drs": self.pick(0, 12, None),
                    }
                    | {
                        "sample_source": self.pick(
                            "car", "car\t", " car", "c ar", " ", "", None
                        )
                    }
                    | {
                        "distance": self.reading(0, 5000),
                        "x": None,
                        "y": 0.0,
                        "z": self.pick(1.0, nan, None),
                    }
                )
                rows.append(
                    row
                    | ({self.pick(*key): None} if self.random.random() < 0.03 else {})
                )
        return self.with_repeats(
            rows + [row | {"sample_source": " car "} for row in self.some(rows, 0.05)]
        )

    def date_text(self, *dates: str) -> str | None:
        return self.pick(
            self.pick(*dates),
            self.pick(*dates) + self.pick(*TIME_SUFFIXES),
            self.pick(*EDGE_CASE_DATES, *dates),
        )

    def drivers(self) -> list[dict]:
        codes = DRIVER_CODES | {
            f"idle{i}": self.pick("IDL", "𝒜𝒜𝒜", "", "LONG", None) for i in range(25)
        }
        return [
            {
                "driver_id": driver,
                "code": code,
                "permanent_number": self.pick(None, 0, 1, 99, 100, 7, 7),
            }
            | {
                name: self.mostly("Name", None, "", " ")
                for name in ("given_name", "family_name", "nationality", "url")
            }
            | {
                "date_of_birth": self.date_text(
                    "1899-12-31", "1900-01-01", "2000-02-29", "2009-12-31", "2010-01-01"
                )
            }
            for driver, code in codes.items()
        ]

    def strategies(self) -> list[dict]:
        def make_stop() -> dict | None:
            pit_lap = self.mostly(self.random.randint(1, 9), None, 0, -2, 38, 500, 1)
            return (
                None
                if self.random.random() < 0.02
                else {"pit_lap": pit_lap, "compound": self.compound()}
            )

        return [
            {
                "strategy_id": 900 - i,
                "season": season,
                "round": round_number,
                "driver_id": self.pick(*DRIVER_IDS),
            }
            | {
                "stops": self.mostly(
                    [make_stop() for _ in range(self.pick(0, 1, 1, 2, 3))], None, []
                )
            }
            for i, (season, round_number) in enumerate(
                self.pick(*RACES, *RACES[2:3] * 6) for _ in range(400)
            )
        ]

    def races(self) -> list[dict]:
        years = [
            1949,
            1995,
            1996,
            2013,
            2014,
            2022,
            2023,
            2024,
            2024,
            2022,
            2022,
            2025,
            1950,
            2022,
            2024,
        ]
        return [
            {
                "race_id": race_id,
                "year": year,
                "round": self.pick(0, 1, 1, 25, 26),
                "circuit_id": self.pick(*CIRCUITS),
            }
            | {
                "race_name": self.mostly("Trophy", None, "", " "),
                "start_time": None,
                "url": None,
            }
            | {
                "race_date": self.date_text(
                    "2024-02-29", "2024-12-31", "2024-01-01", "2023-12-31"
                )
            }
            for race_id, year in enumerate(years)
        ]

    def lap_features(self) -> list[dict]:
        ingest_times = [
            datetime(2024, 1, 3),
            datetime(2024, 3, 10, 2, 30, 0, 5),
            datetime(2024, 6, 1),
            datetime(2025, 1, 1),
        ]
        return [
            {
                "race_id": race_id,
                "driver_id": driver,
                "lap_number": lap,
                "ingested_at": self.pick(*ingest_times),
            }
            | {
                "lap_time_ms": self.mostly(
                    self.random.randint(88_000, 92_000), None, 0, 400_000
                )
            }
            | {"tire_compound": self.compound(), "tire_age_laps": self.mostly(lap % 5)}
            | {
                name: self.mostly(self.random.randint(0, 9000))
                for name in ("gap_to_car_ahead_ms", "gap_to_leader_ms")
            }
            | {
                "position": self.mostly(driver, None, 25),
                "pit_stop_flag": self.mostly(int(lap % 5 == 4), None, 2),
            }
            for race_id, driver in product([*range(10), 77], range(1, 5))
            for lap in self.some(range(self.pick(1, 11, 13, 18)), 0.95)
        ]

    def prediction_log(self) -> list[dict]:
        outcomes = {
            "tire_degradation": (0.0, 50.0, 100.0, 640.5),
            "fuel_consumption": (1.5, 2.0),
            "brake_bias": (57.1,),
            "driving_style": (0.0, 1.0, 1.0, 1.5),
            "pit_urgency": (0.0, 1.0),
            "race_outcome": (1.0, 2.0, 3.0, 4.0),
            "Pit_Urgency": (1.0,),
        }
        rows = []
        for i, model in enumerate(
            self.pick(*outcomes, "pit_urgency") for _ in range(900)
        ):
            predicted = self.pick(
                *(
                    (0.0, 0.25, 0.5, 0.75)
                    if model == "pit_urgency"
                    else outcomes[model]
                ),
                2.0,
            )
            rows.append(
                {
                    "prediction_id": 5000 - i,
                    "model_name": model,
                    "model_version": self.mostly("v1", "v2", "V1"),
                }
                | {
                    "predicted_at": datetime(2024, 9, 1, 23, 59)
                    + timedelta(minutes=self.pick(0, 1, 10_081))
                }
                | {
                    "phase": self.pick("live", "live", "validation", "Live"),
                    "race_id": self.mostly(1, *range(2, 14)),
                }
                | {
                    "driver_id": self.random.randint(1, 6),
                    "lap_number": self.pick(None, 1, 2, 5, 29, 30),
                }
                | {
                    "tire_compound": self.mostly(self.compound(), "all"),
                    "latency_ms": self.pick(None, 499, 500, 9000),
                }
                | {"predicted": self.mostly(predicted, None, nan, inf)}
                | {"actual": self.mostly(self.pick(*outcomes[model]), None, nan, -inf)}
            )
        return rows

    def brake_settings(self) -> list[dict]:
        rows = []
        for race_id, lap in product(range(20), range(1, 16)):
            tire_ages = {"tire_age_front": lap, "tire_age_rear": self.mostly(lap, None)}
            tire_temps = {
                "tire_temp_front": self.mostly(95.0, nan),
                "tire_temp_rear": self.mostly(90.0, inf),
            }
            track = {
                "track_braking_zones": race_id % 4,
                "downforce_level": self.pick("Low", " high ", "", None),
            }
            front_bias = self.mostly(52 + 0.2 * lap + race_id % 4, 0.0, 99.9, nan, None)
            car = {
                "fuel_load": 100.0 - lap,
                "driver_brake_pref": 55.0,
                "brake_bias_front": front_bias,
            }
            rows.append(
                {"race_id": race_id, "driver_id": 1, "lap_number": lap}
                | tire_ages
                | tire_temps
                | track
                | car
            )
        return self.with_repeats(rows)

    def live_telemetry(self) -> list[dict]:
        rows, message_ids = [], count()
        # The timestamps cross midnight and reach an hour that some time zones skip for daylight saving time.
        for minute in self.some([*range(40), *range(150, 156)], 0.95):
            lag_seconds = self.pick(90, 90, 90, 90, 90, 400, 300, 60, -2.5)
            for _ in range(self.pick(1, 6, 12)):
                elapsed = timedelta(
                    minutes=minute, seconds=self.pick(0, 7.25, 59.999999)
                )
                published_at = datetime(2024, 3, 9, 23, 45) + elapsed
                message = (
                    {
                        "message_id": next(message_ids),
                        "published_at": published_at,
                        "driver_id": self.pick("ada", ""),
                    }
                    | {
                        "race_id": self.pick(
                            "2024_7", "2024_7_1", "x_7", "2024_7\n", ""
                        ),
                        "lap": self.pick(1, 2),
                    }
                    | {
                        "sampled_at": published_at - timedelta(seconds=lag_seconds),
                        "speed": self.pick(0.0, 400.0, 211.5),
                    }
                    | {
                        "throttle": self.pick(0.0, 0.35, 1.0),
                        "brake": self.pick(True, False),
                    }
                    | {"gear": self.pick(-1, 8), "rpm": self.pick(0, 20_000)}
                )
                invalid_fields = [(name, None) for name in list(message)[2:]]
                invalid_fields += [
                    ("lap", 0),
                    ("speed", nan),
                    ("speed", 401),
                    ("throttle", inf),
                    ("gear", -2),
                    ("rpm", -1),
                ]
                rows.append(message | dict(self.some(invalid_fields, 0.03)))
        return self.with_repeats(rows)

    def without_some(self, fields: dict) -> dict:
        return dict(self.some(fields.items(), 0.92))

    def json_text(self, items: list, table_key: str, list_key: str) -> str | None:
        document = self.pick(
            items, {"MRData": {"total": "1", table_key: {list_key: items}}}, items[0]
        )
        text = json.dumps(
            document, indent=self.pick(None, 2), ensure_ascii=self.pick(True, False)
        )
        malformed = (
            None,
            "",
            text[:-1],
            text[: len(text) // 2],
            text + " and more",
            text.replace('"', "'"),
            "<html>",
        )
        return self.pick(
            text,
            text,
            f"\n {text}\r\n",
            self.pick(*malformed, "[]", "{}", "7", '"text"', "null"),
        )

    def race_page(self, dataset: str) -> dict:
        make_time = self.time_text

        def make_number() -> str:
            return self.mostly(
                self.pick("1", "2", "03"), "", "R", "-1", "1.0", " 1", "9" * 20
            )

        def make_entry(**fields: object) -> dict:
            driver = {"driverId": self.pick(*DRIVER_CODES)}
            team = {"constructorId": 'te"am\\'}
            return self.without_some(
                {
                    "position": make_number(),
                    "Driver": driver,
                    "Constructor": team,
                    **fields,
                }
            )

        def make_timing() -> dict:
            return {
                "driverId": self.pick(*DRIVER_CODES),
                **self.without_some({"position": make_number(), "time": make_time()}),
            }

        list_key, make_item = {
            "results": (
                "Results",
                lambda: make_entry(
                    number=make_number(),
                    grid=make_number(),
                    points=self.pick("25", "0.5", "-1"),
                ),
            ),
            "laps": (
                "Laps",
                lambda: self.without_some(
                    {
                        "number": make_number(),
                        "Timings": [make_timing() for _ in range(4)],
                    }
                ),
            ),
            "pit_stops": (
                "PitStops",
                lambda: make_entry(
                    driverId="bo",
                    lap=make_number(),
                    stop=make_number(),
                    duration=make_time(),
                ),
            ),
            "qualifying": (
                "QualifyingResults",
                lambda: make_entry(Q1=make_time(), Q2=make_time()),
            ),
        }[dataset]
        fields = {
            "season": "1",
            "raceName": "Émile\tCup",
            "Circuit": self.pick({"circuitId": "ring"}, {}),
        }
        return self.without_some(
            {**fields, list_key: [make_item() for _ in range(self.pick(0, 2, 4, 4))]}
        )

    def csv_text(self, values_by_column: dict[str, list[str]]) -> str | None:
        header = self.random.sample(
            list(values_by_column),
            self.pick(len(values_by_column), len(values_by_column) - 1),
        )
        buffer = io.StringIO()
        quoting = self.mostly(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        writer = csv.writer(
            buffer, lineterminator=self.pick("\n", "\r\n"), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(self.pick(0, 3, 8, 8)):
            fields = [self.pick(*values_by_column[name]) for name in header]
            writer.writerows(
                [self.mostly(fields, [], fields[:-2], [*fields, "0 days 00:00:09"])]
                * self.mostly(1, 2)
            )
        return self.mostly(
            buffer.getvalue(), None, "", buffer.getvalue().rstrip("\r\n")
        )

    def landed_files(self) -> list[tuple[str, str | None]]:
        int_values = ["1", "2.0", "3.00", "2.5", "-4", "", "NA", " 1"]
        names = ["ADA", "BOB", "a, b", 'say "hi"', '"', "", "null", " é "]
        timing = {
            "driverId": names,
            "time": ["1:30.5", ""],
            "season": int_values,
            "lap": int_values,
            "raceName": names,
        }
        laps = {
            "Driver": names,
            "LapNumber": int_values,
            "LapTime": EDGE_CASE_DURATIONS,
            "Time": ["1.5"],
            "TyreLife": int_values,
        }
        samples = {
            "Time": EDGE_CASE_DURATIONS,
            "time": ["7"],
            "Speed": ["1e2", "3.5", ""],
            "Brake": ["True"],
        }
        samples["a.b `c`"] = int_values
        files = []
        for dataset, race in product(
            ("results", "laps", "pit_stops", "qualifying"),
            ["2024/01", "2024/x", "2030/1"],
        ):
            for race_path in (race, "{}/{}".format(*self.pick(*RACES))):
                pages = [self.race_page(dataset) for _ in range(2)]
                content = self.json_text(pages + pages[:1], "RaceTable", "Races")
                files.append((f"history/{dataset}/{race_path}.json", content))
        for path, entity, key in [
            ("seasons", "Season", "season"),
            ("circuits", "Circuit", "circuitId"),
        ] * 2:
            details = {
                "circuitName": self.pick(*names),
                "Location": {"country": self.pick(*names)},
            }
            entries = [
                self.without_some({key: self.pick(*names), "url": str(n), **details})
                for n in range(5)
            ]
            files.append(
                (
                    f"history/{path}.json",
                    self.json_text(entries, f"{entity}Table", f"{entity}s"),
                )
            )
        for stem in ("2023", "all", "old/2001"):
            person = {
                name: self.pick(*names)
                for name in ("givenName", "familyName", "nationality")
            }
            sampled_drivers = self.some(DRIVER_CODES.items())
            entries = [
                self.without_some({"driverId": driver, "code": code, **person})
                for driver, code in sampled_drivers
            ]
            files.append(
                (
                    f"history/drivers/{stem}.json",
                    self.json_text(entries, "DriverTable", "Drivers"),
                )
            )
        for session in (
            "2024/1/R",
            "2024/01/R",
            "2018/2/FP3",
            "2017/1/R",
            "2024/1/FP4",
            "2024/x/Q",
            "2030/1/S",
        ):
            for stem in (
                "laps",
                "weather",
                "telemetry_all",
                "telemetry_ADA",
                "telemetry",
            ):
                files.append(
                    (
                        f"sessions/{session}/{stem}.csv",
                        self.csv_text(laps if stem == "laps" else samples),
                    )
                )
        exports = {
            "laps_2023": timing,
            "laps_2024": timing,
            "laps_24": timing,
            "lap_times": timing,
            "notes": timing,
        }
        exports |= {
            "telemetry/laps_2024": laps,
            "telemetry/telemetry_2024": samples,
            "session_laps": laps,
        }
        for batch, (stem, columns) in product(("1", "b 2", "deep/er"), exports.items()):
            files.append((f"export/{batch}/{stem}.csv", self.csv_text(columns)))
        return [
            *files,
            ("export/1/circuits.csv", "circuitId,circuitName\n"),
            ("export/3/lap_times.csv", "only_here"),
        ]

    def raw_files(self) -> list[dict]:
        files = self.landed_files() + self.some(self.landed_files(), 0.4)
        file_ids = self.random.sample(range(len(files)), len(files))
        rows = [
            {
                "file_id": file_id,
                "file_path": path,
                "landed_at": datetime(2024, 5, self.pick(1, 2)),
                "content": content,
            }
            for file_id, (path, content) in zip(file_ids, files)
        ]
        # Columns are sampled at random, so add one export that guarantees the lap table has all its key columns.
        full_key_csv = "season,round,driverId,lap,time\n2024,1,ada,1,1:30.5\n2024,1.0,bo,1,91\n2024,1,ada,2,\n2024,,bo,2,90\n"
        full_key_file = {
            "file_id": len(files),
            "file_path": "export/4/laps_2024.csv",
            "content": full_key_csv,
        }
        return [*rows, {**full_key_file, "landed_at": datetime(2024, 5, 3)}]


def write_edge_case_lake(lake_dir: Path, seed: int = 7) -> str:
    """Write all tables and return the lake's path."""
    builder = EdgeCaseLakeBuilder(seed)
    for name in TABLE_SCHEMAS:
        write_table(lake_dir, name, getattr(builder, name)())
    return str(lake_dir)
