"""Small test feeds covering the edge cases that the schemas allow.

All names, numbers and malformed strings here are synthetic.
"""

import gzip
import math
import random
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

from epilake import schemas
from tests.support import write_feed

FEEDS = [feed for feed in vars(schemas).values() if isinstance(feed, schemas.Feed)]

COUNTRIES = ["Aland", "Bé, Isles", "Cirra", "Dunmark", "", "Nowhere"]
EDGE_CASE_COUNTRIES = [
    None,
    "aland",
    " Aland ",
    "Be\u0301, Isles",
    "\U0001f600",
    "\uffeeZ",
    "Twin",
]
SOURCES = ['Lab "North"', "lab\\", ""]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'x"y\\"',
    "line\nbreak",
    "cr\rlf\r\n",
    "\ufeffmark",
    "#tab\t",
    "nul\0",
    "é" * 40_000,
]
EDGE_CASE_TEXTS += ["\\N", "null", "\\", '"', '""', "\r", "\u2028"]
EDGE_CASE_LABELS = [
    None,
    "",
    "2021-W5",
    "2021-W05",
    "2021-w05",
    "2021W05",
    "2020-W53",
    "2021-W53",
    "2021-W54",
    "2020-W01",
]
EDGE_CASE_LABELS += [
    "2021-W00",
    "2021-W005",
    "2021-W05\n",
    " 2021-W05",
    "0000-W01",
    "٢٠٢١-W05",
    "2019-W52",
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, -0.0, 0.125, 1e15]
EDGE_CASE_DATES = [
    None,
    date(1999, 12, 31),
    date(2019, 12, 30),
    date(2020, 9, 30),
    date(2400, 2, 29),
]
EDGE_CASE_COUNTS = [None, 0, -5, 2**31 - 1, -(2**31)]
EDGE_CASE_TEST_COUNTS = [
    None,
    "",
    "0",
    " 12 ",
    "+7",
    "-3",
    "n/a",
    "1,200",
    "12\n",
    "\t12",
    "1e3",
    "1.0",
    "9" * 18,
    "9" * 19,
    "+",
]
EDGE_CASE_SHARES = [
    None,
    "",
    ": ",
    ": c",
    "14,4 ",
    "14.4 E",
    "14.445 ",
    "114.4 ",
    "99.995",
    "99.994",
    "-0.005",
    ".5",
    "5.",
]
EDGE_CASE_SHARES += [
    "+3",
    "1e1",
    "1 2",
    "1.2.3",
    "\t4",
    "007",
    "0",
    "14.4 bp",
    "b1p4",
    ".",
]
EDGE_CASE_CELLS = [
    "",
    '""',
    '"a,b"',
    '"x\\"y"',
    '"\\\\"',
    "a\\b",
    " 1",
    "+1",
    "-0",
    "1.",
    "1e3",
    "NaN",
    "9" * 19,
    "9" * 40,
]
EDGE_CASE_CELLS += [
    '"12"',
    "2147483648",
    "2021-02-29",
    "2020-02-29",
    "2021-1-1",
    "0000-01-01",
    "x\ry",
    '"\\\u2028"',
    "1.50",
]
EDGE_CASE_CELLS += ['"line\nfeed"', "0001-01-01", "9999-12-31", "-", "1." + "3" * 400]
DAYS = [date(2020, 9, 21) + timedelta(days) for days in range(140)]


def write_edge_case_feeds(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    cases = _make_case_rows(rng)
    lines = _make_file_line_rows(rng)
    rows_by_feed = {
        "cases_deaths": cases,
        "case_updates": _make_update_rows(rng, cases),
        "hospital_admissions": _make_hospital_rows(rng),
        "testing": _make_testing_rows(rng),
        "testing_regional": _regional(rng),
        "population_by_age": _make_population_rows(rng),
        "population_archives": _make_archive_rows(),
        "file_lines": lines,
        "file_manifest": _make_manifest_rows(lines),
        "country_lookup": _make_lookup_rows(),
        "dim_date": calendar_rows(date(2020, 1, 1), date(2022, 1, 9)),
        "country_response": _make_response_rows(rng),
        "case_deliveries": _make_delivery_rows(random.Random(seed), cases),
    }
    for feed in FEEDS:
        rng.shuffle(rows_by_feed[feed.name])
        write_feed(folder, feed, rows_by_feed[feed.name])
    return str(folder)


def write_empty_feeds(folder: Path) -> str:
    for feed in FEEDS:
        write_feed(folder, feed, [])
    return str(folder)


def calendar_rows(start_date: date, end_date: date) -> list[dict]:
    return [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "date": day,
            "year": day.year,
            "month": day.month,
            "day": day.day,
            "day_name": f"{day:%A}",
            "day_of_year": int(f"{day:%j}"),
            "week_of_month": (day.day + 6) // 7,
            "week_of_year": day.isocalendar().week,
            "month_name": f"{day:%B}",
            "year_month": int(f"{day:%Y%m}"),
            "year_week": int(f"{day:%G%V}"),
        }
        for day in (
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        )
    ]


def _with_corrupted_copies(
    rng: random.Random, rows: list[dict], count: int, edge_cases: dict[str, list]
) -> list[dict]:
    """Append copies of random rows with up to two columns set to edge-case values, plus two all-null rows."""
    copies = [
        rng.choice(rows)
        | {
            name: rng.choice(edge_cases[name])
            for name in rng.sample([*edge_cases], rng.randint(0, 2))
        }
        for _ in range(count)
    ]
    return [*rows, *copies, {}, {}]


def _wave(country: str, day: date) -> float:
    return 60 + 50 * math.sin(day.toordinal() / 12 + COUNTRIES.index(country) // 2)


def _make_case_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "country": country,
            "country_code": "ABC",
            "continent": "Asia" if country == "Cirra" else "Europe",
            "population": 150_000,
            "indicator": indicator,
            "daily_count": int(_wave(country, day) * scale) + rng.randint(0, 3),
            "date": day,
            "rate_14_day": round(_wave(country, day)) * 9.5,
            "source": source,
        }
        for country in COUNTRIES
        for source in SOURCES
        for indicator, scale in [("confirmed cases", 1), ("deaths", 0.02)]
        for day in DAYS
        if rng.random() > 0.01
    ]
    edge_cases = {
        "country": EDGE_CASE_COUNTRIES,
        "country_code": [None, "", " ", "XYZ"],
        "continent": [None, "", "europe", "Europe"],
        "population": [None, 0, -4, 2**40],
        "indicator": [None, "", "null", "Deaths", "recovered", "confirmed_cases"],
        "daily_count": EDGE_CASE_COUNTS,
        "date": EDGE_CASE_DATES,
        "rate_14_day": EDGE_CASE_DOUBLES,
        "source": EDGE_CASE_TEXTS,
    }
    return _with_corrupted_copies(rng, rows, 500, edge_cases)


def _make_update_rows(rng: random.Random, cases: list[dict]) -> list[dict]:
    target_reports = rng.sample(cases[:-500], 60) + cases[-150:]
    timestamps = [
        datetime(2021, 1, 1) + timedelta(seconds=offset)
        for offset in (-900_000, -1, 0, 1, 86_399, 5_000_000)
    ]
    overrides = [
        {},
        {},
        {"population": 7},
        {"continent": "Asia"},
        {"continent": "Europe"},
        {"date": date(2021, 6, 1)},
    ]
    rows = [
        rng.choice(target_reports)
        | rng.choice(overrides)
        | {
            "update_id": update_id,
            "received_at": rng.choice(timestamps),
            "withdrawn": rng.choice([None, False, False, True]),
            "daily_count": rng.choice([1, 2, *EDGE_CASE_COUNTS]),
        }
        for update_id in range(-5, 600)
    ]
    return rows + rng.sample(rows, 80)


def _make_delivery_rows(rng: random.Random, cases: list[dict]) -> list[dict]:
    timestamps = [
        datetime(2020, 10, 1, hour) + timedelta(days)
        for days in range(0, 60, 5)
        for hour in (0, 23)
    ]
    reports = rng.choices([*cases[:60], *cases[-200:]], k=800)
    rows = [
        report | {"delivery_id": i, "received_at": rng.choice(timestamps)}
        for i, report in enumerate(reports)
    ]
    rows = [
        row | rng.choice([{}, {"daily_count": rng.randint(-5, 200)}]) for row in rows
    ]
    return rows + rng.sample(rows, 50)


def _make_hospital_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "country": country,
            "indicator": indicator,
            "date": day,
            "year_week": f"{day:%G-W%V}",
            "value": (
                5.0
                if country == "Cirra"
                else round(_wave(country, day - timedelta(9))) + rng.choice([0, 0.25])
            ),
            "source": source,
            "url": "https://example.org/?a=1,2",
        }
        for country in COUNTRIES[:4]
        for source in SOURCES[1:]
        for indicator in schemas.DAILY_HOSPITAL_INDICATORS
        | schemas.WEEKLY_HOSPITAL_INDICATORS
        for day in (DAYS if indicator.startswith("Daily") else DAYS[::7])
        if country == "Cirra" or not source or day.day % 20 < 8
    ]
    edge_cases = {
        "country": EDGE_CASE_COUNTRIES,
        "indicator": [
            None,
            "",
            "daily icu occupancy",
            "Daily_ICU_occupancy",
            "country",
            "a.b `c`",
        ],
        "date": EDGE_CASE_DATES,
        "year_week": EDGE_CASE_LABELS,
        "value": EDGE_CASE_DOUBLES[:-1],
        "source": EDGE_CASE_TEXTS,
        "url": EDGE_CASE_TEXTS,
    }
    constant_rows = [row for row in rows if row["country"] == "Cirra"]
    null_source_row = {
        "country": "Dunmark",
        "indicator": schemas.ICU_OCCUPANCY,
        "date": date(2020, 9, 30),
        "value": 2.5,
    }
    varying_rows = [row for row in rows if row["country"] != "Cirra"]
    return [
        *constant_rows,
        null_source_row,
        null_source_row,
        *_with_corrupted_copies(rng, varying_rows, 400, edge_cases),
    ]


def _make_testing_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "country": country,
            "country_code": "AB",
            "year_week": f"{day:%G-W%V}",
            "new_cases": 50,
            "tests_done": str(tests := rng.randint(900, 1100)),
            "population": 100_000,
            "testing_rate": float(tests),
            "positivity_rate": 5000 / tests,
            "testing_data_source": source,
        }
        for country in COUNTRIES
        for source in SOURCES[:2]
        for day in DAYS[::7]
    ]
    edge_cases = {
        "country": EDGE_CASE_COUNTRIES,
        "year_week": EDGE_CASE_LABELS,
        "new_cases": EDGE_CASE_COUNTS,
        "tests_done": EDGE_CASE_TEST_COUNTS,
        "population": [None, 0, -1],
        "testing_rate": EDGE_CASE_DOUBLES,
        "positivity_rate": EDGE_CASE_DOUBLES,
        "testing_data_source": EDGE_CASE_TEXTS,
    }
    overflow_rows = [rows[0] | {"tests_done": "9" * 18}] * 10
    return [
        *overflow_rows,
        rows[0] | {"year_week": "2020-W01"},
        *_with_corrupted_copies(rng, rows, 600, edge_cases),
    ]


def _regional(rng: random.Random) -> list[dict]:
    rows = [
        {
            "country": country,
            "year_week": f"{day:%G-W%V}",
            "level": level,
            "region": region,
            "new_cases": 3,
            "tests_done": tests,
            "testing_data_source": SOURCES[0],
        }
        for country in COUNTRIES[:3]
        for day in DAYS[::14]
        for level, region, tests in [
            ("national", "AL", 30),
            ("subnational", "R1", 10),
            ("subnational", "R2", 20),
        ]
    ]
    edge_cases = {
        "country": EDGE_CASE_COUNTRIES,
        "year_week": EDGE_CASE_LABELS,
        "level": [None, "National", "national", "subnational"],
        "region": [None, "", "R3", "R4", "R5,x", "r1"],
        "region_name": EDGE_CASE_TEXTS,
        "new_cases": EDGE_CASE_COUNTS,
        "tests_done": EDGE_CASE_COUNTS,
        "testing_data_source": EDGE_CASE_TEXTS,
    }
    return _with_corrupted_copies(rng, rows, 200, edge_cases)


def _make_population_rows(rng: random.Random) -> list[dict]:
    year_columns = schemas.POPULATION_BY_AGE.columns[1:]
    rows = [
        {"packed_key": f"PC_{group},{code}"}
        | {year: f"{rng.uniform(1, 30):.1f} " for year in year_columns}
        for code in [
            "UK",
            "DK",
            "BI",
            "",
            "R5,x",
            *(f"R{number}" for number in range(40)),
        ]
        for group in schemas.AGE_GROUPS
        if (code, group) != ("R4", "Y80_MAX")
    ]
    keys = [
        None,
        "",
        ",",
        "PC_Y0_14",
        "Y0_14,UK",
        "PC_PC_Y0_PC_14,DK",
        "PC_Y0_14, UK",
        "PC_Y0_14,uk",
        "PC_TOTAL,CI",
    ]
    country_rows = [
        rng.choice(rows[:18]) | {"y2019": share} for share in EDGE_CASE_SHARES
    ]
    edge_cases = {
        "packed_key": keys,
        "y2008": EDGE_CASE_SHARES,
        "y2019": EDGE_CASE_SHARES,
    }
    return country_rows + _with_corrupted_copies(rng, rows, 150, edge_cases)


def _make_archive_rows() -> list[dict]:
    header = b"indic_de,geo\\time\t2008 \t2009 "
    text = (
        header
        + b'\r\nPC_Y0_14,AA\t1.5 e\t: \r\n\r\n"PC_\\"Y\\\\,\xc3\xa9"\t""\t"open\n\nsame\nsame\n'
        + b"x\t" * 20
    )
    compressed = gzip.compress(text)
    contents = [
        compressed,
        compressed,
        None,
        b"",
        text,
        compressed[:-3],
        compressed[:-8] + b"\0\0\0\0" + compressed[-4:],
        compressed + b"junk",
        compressed + gzip.compress(b"\nsecond member\r"),
        gzip.compress(b""),
        gzip.compress(header),
        gzip.compress(b"\nbelow an empty header\n"),
        gzip.compress(
            header
            + b"\n"
            + b"".join(b"%d\t%s\r\n" % (row, b"7" * 900) for row in range(2500))
        ),
    ]
    timestamps = [
        datetime(2020, 12, 31, 18, 30),
        datetime(2020, 12, 31, 18, 29, 59),
        datetime(2021, 3, 14, 2, 30),
    ]
    return [
        {
            "archive_id": archive_id,
            "uploaded_at": timestamps[archive_id % 3],
            "content": content,
        }
        for archive_id, content in enumerate(contents, start=-1)
    ]


def _make_file_line_rows(rng: random.Random) -> list[dict]:
    defaults_by_type = {
        "string": "Aland",
        "int": "12",
        "bigint": "3000000000",
        "double": "1.25",
        "date": "2021-01-02",
    }
    hospital_indicators = cycle(
        [schemas.ICU_OCCUPANCY, *schemas.WEEKLY_HOSPITAL_INDICATORS]
    )
    feeds = [schemas.CASES_DEATHS] * 3 + [
        schemas.HOSPITAL_ADMISSIONS,
        schemas.TESTING,
        schemas.TESTING_REGIONAL,
    ]
    files = {}
    for feed in [*feeds, schemas.COUNTRY_RESPONSE]:
        header = ",".join(feed.columns)
        header_variants = [
            header,
            "\ufeff" + header.upper(),
            ",".join(reversed(feed.columns)),
            f"{header},country,date",
        ]
        for header_line in header_variants:
            indicator = (
                next(hospital_indicators)
                if feed is schemas.HOSPITAL_ADMISSIONS
                else "deaths"
            )
            overrides = {
                "continent": "Europe",
                "indicator": indicator,
                "tests_done": "900",
                "year_week": "2021-W05",
            }
            cells = [
                overrides.get(name, defaults_by_type[data_type])
                for name, data_type in feed.types.items()
            ]
            corruption_rate = rng.choice([0, 0.05, 0.25])
            data = [
                ",".join(
                    rng.choice(EDGE_CASE_CELLS) if rng.random() < corruption_rate else c
                    for c in cells
                )
                for _ in range(60)
            ]
            malformed_lines = [
                "",
                data[0] + ",more",
                "short",
                data[0] + '"',
                '"a"b,' + data[0],
                f'"{data[0]}\\"',
                "," * 8,
            ]
            long_line = '"' + 'a,\\"' * 20_000 + '",' + ",".join(cells[1:])
            extra_lines = (
                [*malformed_lines, long_line, header.title(), "\ufeff" + header]
                if corruption_rate
                else []
            )
            files[f"{feed.name.removesuffix('_regional')}/release/{len(files)}.csv"] = [
                header_line,
                *data,
                *extra_lines,
            ]
    edge_case_urls = ["", "/", "testing", "testing/release", "../up.csv", "_a/.b"]
    edge_case_urls += ["a b/é%41+*~:.crc", "x/y._COPYING_", "é" * 99]
    files |= {
        url: rng.choice([[""], ["only,a,header"], ["value", "1.5", "", "x"]])
        for url in edge_case_urls
    }
    return [
        {"relative_url": url, "line_no": 10**9 * index - 5, "line": line}
        for url, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_manifest_rows(lines: list[dict]) -> list[dict]:
    urls = list(dict.fromkeys(line["relative_url"] for line in lines))
    entries = [
        (url, f"file-{index}.csv")
        for index, url in enumerate(urls)
        if index not in (4, 5, 9)
    ]
    entries += [
        entries[0],
        (urls[0], "second_name"),
        (urls[4], "plain.csv.gz"),
        (urls[20], "file-8.csv"),
    ]
    entries += [
        (urls[1], name)
        for name in ("cases_deaths.csv", "population", "bkp", "a._COPYING_")
    ]
    entries += [
        (None, "file-0.csv"),
        ("gone.csv", "file-1.csv"),
        (None, None),
        (None, None),
    ]
    entries += [
        (urls[5], name)
        for name in (
            None,
            "",
            "../up",
            ".hidden",
            "_x",
            "a/b",
            "é",
            "name\n",
            "n" * 300,
        )
    ]
    return [{"relative_url": url, "file_name": name} for url, name in entries]


def _make_lookup_rows() -> list[dict]:
    rows = [
        ("Aland", "UK", "ALA", "Europe", 2**33),
        ("Aland", "UK", "ALA", "Europe", 2**33),
        ("Twin", "UK", "ALA", "Europe", 0),
        ("Bé, Isles", "BI", None, "Europe", 900_000),
        ("Bé, Isles", "BA", "BEI", "", -1),
        ("Cirra", "CI", 'C"\\', "line\nbreak", None),
        ("Dunmark", "DK", "", " Europe ", 900_000),
        ("ALAND", None, None, None, None),
        ("", "", "EMP", None, 5),
        (None, "DK", "NUL", "Europe", 10),
        (None, None, None, None, None),
    ]
    return [dict(zip(schemas.COUNTRY_LOOKUP.columns, row, strict=True)) for row in rows]


def _make_response_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "country": rng.choice(COUNTRIES[:5]),
            "response_measure": rng.choice(
                ["Masks", "curfew", "Écoles", "", "\U0001f637", "\uffee"]
            ),
            "date_start": (start := rng.choice(DAYS[::5])),
            "date_end": start + timedelta(rng.choice([-1, 0, 3, 4, 9, 40])),
        }
        for _ in range(120)
    ]
    edge_cases = {
        "country": EDGE_CASE_COUNTRIES,
        "response_measure": [None],
        "date_start": EDGE_CASE_DATES,
        "date_end": [None, date(9999, 12, 31)],
    }
    return _with_corrupted_copies(rng, rows, 50, edge_cases)
