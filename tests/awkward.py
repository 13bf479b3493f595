"""Small edge-case tables with many ties, duplicates, hot keys, and boundary and malformed values.

All data here, including the corrupted text, is synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.tables import (
    INCIDENT_HEADER,
    csv_line,
    file_lines,
    source_time,
    write_tables,
)

EDGE_CASE_DATES = [
    None,
    "",
    "not a date",
    "1/2/2020 1:00:00 AM",
    "2020-03-08T02:05:09",
    "01/02/2020",
    "02/30/2020 01:00:00 AM",
    "01/02/2020 13:00:00 PM",
    "01/02/2020 00:30:00 AM",
    "01/02/2020 01:00:00 pm",
    "01/02/2020 01:00:00 PM ",
    "01/02/-2020 01:00:00 AM",
    "01/02/0000 01:00:00 AM",
    "01/01/1900 12:00:00 AM",
    "12/31/1969 11:59:59 PM",
    "03/08/2020 02:30:00 AM",
    "12/31/2019 11:59:59 PM",
    "06/01/2017 12:00:00 PM",
    "02/03/2025 12:00:00 PM",
    "01/01/2031 12:00:00 AM",
]
OFFENCES = [
    *["AGGRAVATED ASSAULT"] * 5,
    *['THEFT, "MINOR"'] * 3,
    "ARMED, AGGRAVATED ASSAULT",
    "aggravated assault",
    "AGGRAVATED  ASSAULT",
    "DAÑO",
    "",
    None,
]
STATUSES = ["Invest Cont"] * 4 + [
    "UNK",
    "Arrest Made",
    "Arrest Made",
    "invest cont ",
    "",
    None,
]
AGES = [None, -1, 0, 1, 17, 18, 24, 25, 40, 64, 65, 999]
CODES = ["0100", "0200", "0300", "0400", "0500", "0600", "0700", "100", "0100,0200", ""]
ADDRESSES = [
    "1 MAIN ST",
    " 1  main st ",
    "1 Main St",
    "2 cañada rd",
    '3 "A\\B", REAR',
    " ",
    None,
]
POSITIONS = [
    *[(41.6, -101.4)] * 4,
    (0.0, 0.0),
    (41.6, 0.0),
    (None, -101.4),
    (-101.4, 41.6),
    (41.6, 101.4),
    (-41.5, 78.7),
    (10.0, 179.9995),
    (10.0, -179.9995),
    (89.9995, 10.0),
    (89.9995, -170.0),
]
STATIONS = [
    (1, "NORTH", -101.41, 41.61),
    (1, "NORTH ANNEX", -101.38, 41.6),
    (2, "SOUTH", -101.4, 41.55),
    (2, "SOUTH", -101.4, 41.55),
    (3, None, -101.35, 41.62),
    (4, "SOUTH", None, 41.6),
    (7, "TWIN", -101.35, 41.62),
    (8, "ISLAND", -90.0, 30.0),
    (None, "DEPOT", -101.39, 41.63),
]
CODE_LINES = [
    "0100 Showed a GUN",
    "0100 Showed a GUN",
    "0200 Weapon concealed",
    "0300 Fire had begun",
    "0400  Window forced ",
    "0500 Door forced",
    "0500",
    "0600\tBlunt weapon",
    "",
    " 0700 Handgun",
    "0900 ",
]
INCOMES = [
    "$52,300",
    " $9,000.50 ",
    "52300",
    "$0",
    "-$70",
    "$200,000+",
    "---",
    "NaN",
    "",
    None,
]


def _random_time(rng: random.Random) -> datetime:
    """Return a time usually within a second of a half-week step, to exercise gap boundaries."""
    elapsed = timedelta(
        hours=84 * rng.randrange(30), seconds=rng.choice([0, 0, 0, 1, -1, 40_000])
    )
    return datetime(2019, 12, 1) + elapsed


def _random_report_no(rng: random.Random) -> int:
    return 2**40 if rng.random() < 0.25 else rng.randrange(-20, 400)


def _random_incident(rng: random.Random) -> tuple:
    nearby = (round(rng.gauss(41.6, 0.008), 3), round(rng.gauss(-101.4, 0.012), 3))
    codes = " ".join(rng.choices(CODES, k=rng.choice([0, 1, 2, 4, 5, 6, 8, 20])))
    return (
        _random_report_no(rng),
        (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.1
            else source_time(_random_time(rng))
        ),
        (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.2
            else source_time(_random_time(rng))
        ),
        rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
        rng.choice(OFFENCES),
        rng.choice(AGES),
        rng.choice(STATUSES),
        None if rng.random() < 0.1 else codes,
        rng.choice(ADDRESSES) if rng.random() < 0.5 else f"{rng.randrange(25)} SIDE ST",
        rng.choice([1, 1, None, rng.randrange(45)]),
        *(rng.choice(POSITIONS) if rng.random() < 0.5 else nearby),
    )


def _random_update(rng: random.Random, update_id: int) -> tuple:
    changed_at = _random_time(rng) + timedelta(
        days=rng.choice([0, 0, 0, 2, 30, 90, 330])
    )
    delay = timedelta(
        hours=rng.choice([-900, 0, 1, 168, 2000]), seconds=rng.choice([0, 0, 1])
    )
    withdrawn = rng.random() < 0.15
    received_at = changed_at + delay
    return (
        update_id,
        _random_report_no(rng),
        changed_at,
        received_at,
        rng.choice(STATUSES),
        withdrawn,
    )


def _random_census_row(rng: random.Random) -> tuple:
    return (
        rng.choice([1, None, *range(40)]),
        rng.choice([None, 0, -1, 2**31 - 1, *[100, 200, rng.randrange(5000)] * 3]),
        rng.choice([None, 0, -30, *[50, 100, rng.randrange(2000)] * 3]),
        rng.choice([None, 0.0, 31.5, 44.0]),
    )


def _random_income_row(rng: random.Random) -> tuple:
    return (
        1 if rng.random() < 0.3 else rng.choice([None, *range(5, 45)]),
        rng.choice(["Hill", "Hill", "HILL", "Bay, East", None, None, None]),
        rng.choice([*INCOMES, *[f"${rng.randrange(99_000):,}"] * 6]),
    )


def _delivered_lines(rng: random.Random, header: str, rows: list[tuple]) -> list[str]:
    lines = [""] * rng.choice([0, 2, 20]) + [header]
    for row in rows:
        values = list(row)
        if rng.random() < 0.3:
            edge_values = [
                None,
                "N/A",
                "07",
                "+7",
                " 7",
                "7.0",
                "1e1",
                "NaN",
                "3000000000",
                "9" * 20,
            ]
            values[rng.randrange(len(values))] = rng.choice(edge_values)
        line = csv_line(values)
        unclosed_quote = csv_line(values[:-1]) + ',"1'
        malformed = [
            line + ",more",
            csv_line(values[:2]),
            unclosed_quote,
            "",
            "  ",
            header,
        ]
        lines += [rng.choice(malformed) if rng.random() < 0.2 else line] * rng.choice(
            [1, 1, 1, 2]
        )
    return lines


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    old_rows, new_rows = (
        [_random_incident(rng) for _ in range(count)] for count in (350, 250)
    )
    updates = [_random_update(rng, update_id) for update_id in range(400)]
    updates.append((400, 1, datetime(1969, 12, 31), datetime(1970, 1, 1), None, False))

    def make_csv(
        dataset: str, file_name: str, header: str, rows: list[tuple]
    ) -> list[tuple]:
        return file_lines(dataset, file_name, _delivered_lines(rng, header, rows))

    def make_rows(row_factory, count: int) -> list[tuple]:
        return [row_factory(rng) for _ in range(count)]

    csv_lines = [
        *make_csv(
            "incidents_old",
            "old 1.csv",
            INCIDENT_HEADER,
            make_rows(_random_incident, 40),
        ),
        *make_csv(
            "incidents_old",
            "_año/*" * 60,
            'A ,"B,b",,C',
            make_rows(_random_incident, 30),
        ),
        *make_csv(
            "incidents_new",
            "new.csv",
            INCIDENT_HEADER + ",Extra",
            make_rows(_random_incident, 40),
        ),
        *make_csv("incidents_new", "header only.csv", INCIDENT_HEADER, []),
        *make_csv("stations", "stations.csv", "PREC,DIVISION,X,Y", STATIONS),
        *make_csv(
            "zip_population",
            "census.csv",
            "Zip,People,Homes,Age",
            make_rows(_random_census_row, 30),
        ),
        *make_csv(
            "zip_income",
            "income.csv",
            "Zip,Community,Income",
            make_rows(_random_income_row, 30),
        ),
        *make_csv("incidents_old_notes", "notes.csv", "Note", [("ignored",)]),
        *file_lines("stations", "blank.csv", ["", ""]),
    ]
    rng.shuffle(csv_lines)
    return write_tables(
        data_dir,
        files=3,
        incidents_old=old_rows + old_rows[:20] + old_rows[:1] * 12,
        incidents_new=new_rows + old_rows[15:30],
        stations=STATIONS,
        mo_lines=list(enumerate(CODE_LINES, start=1)),
        zip_population=make_rows(_random_census_row, 70)
        + [(1, 100, -30, None), (1, 100, 900, 20.0)],
        zip_income=make_rows(_random_income_row, 120),
        csv_lines=csv_lines,
        case_updates=updates + updates[:40] + updates[:1] * 12,
    )
