"""Small tables, made up for the tests, in which nearly every row is awkward in some way."""

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from tests.support import NOON, write_tables

_NO_BREAK = "\N{NO-BREAK SPACE}"
_IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
_UTILITIES = ["VELMAR", "VELMAR", "VELMAR", "007", "a b/c", "future", "no profile"]
_ACCOUNTS = [
    *(str(number) for number in range(10, 70)),
    *(
        "012",
        "0021",
        "-12",
        "+5",
        "-",
        "",
        "12 ",
        "1a",
        "1A",
        "123456789012",
        "pending",
        "é7",
        "\N{GRINNING FACE}1",
    ),
]
_NAMES = [
    *(f"Deal {letter}" for letter in "ABCDEFGHIJKLMNOP"),
    *(
        "deal a",
        "Deal A - (1)",
        "#",
        "a#b\\c",
        "50% & <more>",
        'say "hi"',
        "..",
        "工房",
        "\N{GRINNING FACE}",
        "ｚ",
    ),
    "x" * 300,
    "two\nlines",
    f"{_NO_BREAK}Deal B;",
]
_BROKERS = ["Acme", "acme", f"Acme{_IDEOGRAPHIC_SPACE}", "", " ", "Bolt"]
_INVALID_DATES = [
    "",
    "TBD",
    "2023-02-30",
    "45306",
    "9999-12-31",
    "2023-7-4",
    "2023-07-04 24:00:00",
    "2023-07-04\n",
    None,
]
_REASONS = [None, "", " ", "Closed", "CLOSED ", "Éteint", "éteint", "a\tb\x07_x0041_"]


def write_messy_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        utility_profiles=_profiles(),
        feed_patterns=_make_feed_patterns(),
        submissions=_make_submissions(rng),
        usage_reads=_reads(rng),
        account_responses=_make_responses(rng),
        feed_files=_make_feed_files(),
        published_reports=_make_published_files(rng),
        **_make_snapshots(rng),
    )


def _profiles() -> list[dict]:
    settings = [
        ("VELMAR", 4, 1, True),
        ("007", 6, 0, True),
        ("a b/c", 2, 0, False),
        ("future", 4, 0, True),
        ("idle", 4, 2, True),
    ]
    return [
        {
            "utility": utility,
            "acct_len": width,
            "read_type": read_type,
            "in_all": in_all,
            "output_folder": f"out/{utility}",
            "snapshot_folder": "snap/bad" if utility == "007" else "snap/good",
        }
        for utility, width, read_type, in_all in settings
    ]


def _make_feed_patterns() -> list[dict]:
    patterns = [
        ("VELMAR", 0, "d[1]", 2),
        ("VELMAR", 1, "d[1]", 2),
        ("007", 0, "d 2", 3),
        ("007", 1, "d[1]", 2),
        ("future", 0, "f", 0),
    ]
    return [
        dict(zip(("utility", "src_rank", "folder", "prefix_len"), pattern))
        for pattern in patterns
    ]


def _format_date_randomly(rng: random.Random, day: date) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(_INVALID_DATES)
    unpadded = f"{day.month}/{day.day}/{day.year}"
    variants = [
        f"{day}",
        f"{day}",
        f" {day} 23:59:59 ",
        unpadded,
        f"{day:%m/%d/%Y}",
        f"{day:%Y%m%d}",
    ]
    return rng.choice(variants)


def _make_submissions(rng: random.Random) -> list[dict]:
    rows, row_no = [], -5
    for _ in range(330):
        row_no += rng.choice([1, 1, 1, 2, 70_000, 2**40])
        day = date(2024, 1, 1) + timedelta(rng.randrange(92))
        account = rng.choice(_ACCOUNTS) + rng.choice(["", "", "", "\t", _NO_BREAK])
        rows.append(
            {
                "utility": rng.choice(_UTILITIES),
                "row_no": row_no,
                "account": None if rng.random() < 0.1 else account,
                "day_submitted": (
                    _format_date_randomly(rng, day) if rng.random() < 0.5 else None
                ),
                "rfp_name": (
                    rng.choice(_NAMES)
                    if len(rows) > 25 and rng.random() < 0.5
                    else None
                ),
                "broker": rng.choice(_BROKERS) if rng.random() < 0.1 else None,
            }
        )
    rows.append(
        {
            "utility": "future",
            "row_no": row_no + 1,
            "account": "10",
            "day_submitted": "2042-03-01",
        }
    )
    rng.shuffle(rows)
    return rows


def _make_feed_row(rng: random.Random, row_no: int) -> dict:
    file_no = rng.randrange(40)
    file_date = date(2024, 1, 15) + timedelta(file_no // 2 * 5 - 1)
    delay = timedelta(days=file_no % 7 // 5 * 9, hours=file_no * 5 % 24)
    return {
        "utility": rng.choice(_UTILITIES),
        "src_rank": file_no % 3 % 2,
        "file_date": file_date,
        "path": f"drop/{'Zaé'[file_no % 3]}{file_no}",
        "row_no": row_no,
        "received_at": datetime.combine(file_date, time(), UTC) + delay,
        "account": rng.choice([None, "12", "12", "13", *rng.sample(_ACCOUNTS[20:], 5)]),
    }


def _reads(rng: random.Random) -> list[dict]:
    def random_amount() -> float | None:
        edge_cases = [None, math.nan, math.inf, 0.0, -0.0, -rng.random()]
        return rng.choice([*edge_cases, *(rng.uniform(1, 900) for _ in range(9))])

    rows = []
    for row_no in range(-40, 1500):
        start = date(2021, 12, 31) + timedelta(
            30 * rng.randrange(27) + rng.choice([0, 0, 0, 1])
        )
        end = start + timedelta(
            rng.choice([29, 29, 30, 30, 31, 61, 0, 1, -1, -45, 400])
        )
        rows.append(
            {
                **_make_feed_row(rng, row_no),
                "from_date": _format_date_randomly(rng, start),
                "to_date": _format_date_randomly(rng, end),
                "projected_usage": random_amount(),
                "total_usage": random_amount(),
                "ldc": rng.choice([None, "", "9"]),
                "meter_no": rng.choice([None, "", "M1"]),
                "remark": rng.choice(_REASONS),
            }
        )
    redelivered_rows = [
        {
            **row,
            **_make_feed_row(rng, 2000 + index),
            "utility": row["utility"],
            "account": row["account"],
            "ldc": None,
        }
        for index, row in enumerate(rng.sample(rows, 200))
    ]
    return rows + redelivered_rows + rng.sample(rows, 100)


def _make_responses(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_make_feed_row(rng, row_no),
            "description": rng.choice([None, "Rejected"]),
            "reason": rng.choice(_REASONS),
        }
        | {"account": rng.choice([None, *_ACCOUNTS])}
        for row_no in range(400)
    ]
    return rows + rows[:30]


def _make_feed_files() -> list[dict]:
    days = [
        "20240301",
        "20240403",
        "20240404",
        "20230101",
        "20240230",
        "3/1/2024",
        "99991231",
    ]
    stems = [f"{prefix}{day}123456" for prefix in ("", "a_", "é__") for day in days]
    names = [stem + suffix for stem in stems for suffix in (".xlsx", ".XLSX")]
    folders = ["d[1]/", "d1/", "d 2/", "d 2/old/", "f/", ""]
    return [
        {"path": folder + name, "content": b"not a workbook"}
        for folder in folders
        for name in [*names, ".xlsx"]
    ]


def _make_published_files(rng: random.Random) -> list[dict]:
    suffixes = [
        ".xlsx",
        " - (0).xlsx",
        " - (1).xlsx",
        " - (2).xlsx",
        " - (01).xlsx",
        " - (1234567890).xlsx",
        ".pdf",
    ]
    folders = [
        "VELMAR/Q2_2024",
        "VELMAR/Q2_2024",
        "007/Q2_2024",
        "a b/c/Q1_2024",
        "007/Q5_2024",
        "007/Q2_2024/old",
    ]
    paths = {
        f"out/{rng.choice(folders)}/{rng.choice(['', *_NAMES])}{rng.choice(suffixes)}"
        for _ in range(150)
    }
    return [
        {"path": path, "modified_at": NOON + timedelta(rng.randrange(2))}
        for path in sorted(paths)
    ]


def _make_snapshots(rng: random.Random) -> dict[str, list[dict]]:
    ages = {
        "good/a.csv": 1,
        "good/b.csv": 1,
        "good/z.csv": 2,
        "good/n.CSV": 0,
        "good/sub/n.csv": 0,
        "bad/a.csv": 0,
    }
    lines = []
    for name in ages:
        days = [
            "",
            "2024-03-01",
            "3/2/2024",
            '" 20240303"',
            "2024-02-30" if name.startswith("bad") else "",
        ]
        for index in range(90):
            tag = rng.choice(
                ["1.5", "-2", "1e2", ".25", "", "n/a", "NaN", "1e999", "3d"]
            )
            site = rng.choice(["", '""', " Main ", '"a, ""b"""', "c:\\d", "x,surplus"])
            fields = [
                rng.choice([str(index), "#1"]),
                rng.choice(_ACCOUNTS),
                rng.choice(days),
                tag,
                site,
            ]
            lines.append(
                {
                    "path": f"snap/{name}",
                    "line": ",".join(fields[: rng.choice([0, 2, 4, 5, 5, 5, 5])]),
                }
            )
    files = [
        {"path": f"snap/{name}", "modified_at": NOON - timedelta(age)}
        for name, age in ages.items()
    ]
    return {"snapshot_files": files, "snapshot_lines": lines}
