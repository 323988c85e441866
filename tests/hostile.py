"""Synthetic test tables containing edge cases and deliberately malformed values."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airtally.schema import FEED_COLUMNS, FEED_HEADERS, ROSTER_COLUMNS
from airtally.sources.tables import SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EMOJI = "\N{CLAPPER BOARD}"

TEXTS = [
    *(
        None,
        "",
        " ",
        NBSP,
        "plain",
        "Plain",
        " plain\t",
        "a,b",
        '"',
        '""',
        '"x"',
        'say "hi"',
    ),
    *(
        "back\\slash\\",
        '\\"',
        "tab\there",
        "two\nlines",
        "cr\rlf\r\n",
        "#hash",
        "null",
        "\\N",
    ),
    *(
        "it's `odd`.",
        "${x}",
        "%s",
        EMOJI,
        "\N{REPLACEMENT CHARACTER}",
        "\x1c",
        "\x85x",
        "a\0b",
    ),
]
STATIONS = (
    ["QAAA"] * 6
    + ["QBBB", "QCCC"] * 2
    + ["QDDD", "QOLD", "QOFF", "qaaa", "QAAA ", "", None]
)
TRACKED = ["DUX", "KEL", "MOB", "JIB", "ZAR"]
PRODUCTS = [
    *("DUX",) * 6,
    *("KEL", "MOB", "JIB") * 2,
    "dux",
    f" KEL{NBSP}",
    "NEW",
    "",
    None,
]
DAYS = [*("Mon",) * 6, "Tue", "Sat", "Sun", "MON", "Mon ", "", None]
NETWORKS = [*("NVQ",) * 8, "ORQ", "NONE", "NVQ ", "", None]
ZONES = ["ET", "ET", "ET", f"CT{NBSP}", "", None]
MARKETS = [*("1",) * 6, "2", "3", "4", " 1", "9", "", None]
DEMOS = ["HH", "HH", "HH", "A25-54", "A18-49", "hh", "", None]
OWNERS = ["Acme", "Acme", " Acme", "acme", "Bolt & Co", "Unassigned", "", " ", None]
ISCIS = [
    *(
        "QDUX0000001N",
        "QDUX0000001N",
        "QDUX0000002nH",
        "QDUX0000003 H",
        " QDUX0000001N",
    ),
    *(
        f"QDUX000000{EMOJI}T",
        f"QDUX0000004{EMOJI}",
        "QDUX0000005.",
        "ELEVEN_CHAR",
        "",
        " ",
        None,
    ),
]
DATES = [
    *("6/1/2026", "06/01/2026", f" 6/2/2026{NBSP}", "6/2/2026", "6/7/2026", "6/8/2026")
    * 4,
    *(
        "5/31/2026",
        "4/19/2026",
        "4/20/2026",
        "5/4/2026",
        "6/14/2026",
        "6/15/2026",
        "11/4/2018",
    ),
    *(
        "2/29/2024",
        "2/29/2026",
        "13/1/2026",
        "0/1/2026",
        "6/1/26",
        "6/1/02026",
        "1/1/0000",
    ),
    *("12/31/1969", "2026-06-03", "6/2/2026 0:00", "6/1/2026\n", "", None),
]
TIMES = [
    *(
        "20:00:00",
        "8:00:00 PM",
        "20:00",
        "20:0:5",
        "20:00:10",
        "20:00:16",
        "20:15:00",
        "19:59:30",
    ),
    *(
        "23:59:55",
        "23:59:59",
        "0:00",
        "12:00:04 am",
        "12:00:00 PM",
        "1:59:59",
        "2:00",
        "6:00",
    ),
    *(
        "5:59:59 AM",
        f"{WIDE_SPACE}9:30:00{NBSP}pM\n",
        "8:15 PM",
        "8:15:00PM",
        "24:00:00",
        "7:60",
    ),
    *(
        "13:00:00 PM",
        "0:10:00 AM",
        "23:59:60",
        "\N{ARABIC-INDIC DIGIT ONE}:00",
        "2015",
        "",
        None,
    ),
]
NUMBERS = [
    *("1", "15", "30", "30.0", "0.5", "1.25") * 3,
    *(
        "0",
        "-0",
        "-1",
        "+2",
        ".5",
        "5.",
        "1.2E+04",
        "5e-2",
        "-7.9",
        "1e999",
        "1e-999",
        "1,234",
    ),
    *(" 5 ", "5\n", "NaN", "Infinity", "1d", "0x10", ".", "e5", "", " ", None),
]
HOURS = [
    "19:00-23:00",
    "20:00-20:00",
    "23:00-2:00",
    "20:00",
    "6:00 - 8:00:00 PM",
    "1:00-2:00-3:00",
]
CHOICES = {
    "product": PRODUCTS,
    "station": STATIONS,
    "network": NETWORKS,
    "market_code": MARKETS,
    "mkt_rank": [
        *NUMBERS,
        "1234",
        "1e19",
        "-1e19",
        "9223372036854775808",
        "-9223372036854775808",
    ],
    "demo": DEMOS,
    "air_day": DAYS,
    "air_time": TIMES,
    "buy_fm_to": [*HOURS, "TBD", "-", None],
    "buy_rotation": ["MTWTF--", "-----SS", f"{EMOJI}-WTFS-", "M-F", "--------", None],
    **dict.fromkeys(["air_date", "week_of"], DATES),
    **dict.fromkeys(["air_isci", "buy_commercial"], ISCIS),
    **dict.fromkeys(
        ["duration_cml", "length_of_spot", "buy_count", "air_count"], NUMBERS
    ),
    **dict.fromkeys(["est_ratings", "act_ratings", "act_impression"], NUMBERS),
    "affiliation": ["NVQ", "NVQ", "ORQ", "", None],
    "sta_type": ["Primary", "Primary", "Digital", None],
    "roster_owner": OWNERS,
}
LATEST_TIMESTAMP = datetime(2026, 6, 22, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(data_dir: Path, **tables: list[dict]) -> None:
    """Write every table as Parquet. Omitted tables are empty and missing values are null."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")


def format_feed_field(value: str | None) -> str:
    """Serialize a value for a tab-delimited feed, stripping line breaks and quoting as needed."""
    if value is None:
        return ""
    value = value.replace("\n", "").replace("\r", "")
    needs_quotes = not value or "\t" in value or '"' in value
    return '"' + value.replace('"', '""') + '"' if needs_quotes else value


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def row(self, columns: tuple[str, ...]) -> dict:
        return {column: self.pick(CHOICES.get(column, TEXTS)) for column in columns}

    def lines(self, count: int, *fixed_rows: dict, **choices: list) -> list[dict]:
        rows = [
            *fixed_rows,
            *(
                {c: self.pick(values) for c, values in choices.items()}
                for _ in range(count)
            ),
        ]
        numbered_rows = [{"line_no": 3 * n + 2, **row} for n, row in enumerate(rows)]
        return self.random.sample(numbered_rows, len(numbered_rows))

    def airings(self) -> list[dict]:
        file_names = [f"S_All_6_{n}.txt" for n in range(40)]
        rows = [
            self.row(FEED_COLUMNS) | {"file_name": self.pick(file_names)}
            for _ in range(2500)
        ]
        rows += [
            self.pick(rows) | {"file_name": self.pick(file_names)} for _ in range(25)
        ]
        rows += [dict(self.pick(rows)) for _ in range(25)]
        rows += [
            self.row(FEED_COLUMNS) | {"file_name": f"S_All_6_{n}.txt"}
            for n in range(40, 48)
        ]
        self.random.shuffle(rows)
        return [row | {"row_id": 7 * n - 100} for n, row in enumerate(rows)]

    def body(self, rows: list[dict]) -> str:
        columns = self.random.sample(FEED_COLUMNS, self.pick([33, 33, 33, 30]))
        headers = [self.pick(FEED_HEADERS[column]) for column in columns]
        headers += self.pick(
            [[], [], [], ["ReportFlag"], ["Remark", "product", ""], ["AirDate"]]
        )
        lines = ["\t".join(self.pick([h, h, f" {h}{NBSP}", f'"{h}"']) for h in headers)]
        for row in rows:
            fields = [format_feed_field(row[column]) for column in columns] + ["x", ""]
            lines.append(
                "\t".join(fields[: self.pick([len(headers)] * 6 + [1, 20, 40])])
            )
            lines += self.pick(
                [[]] * 9 + [[""], [f"\t{NBSP}"], [lines[0]], [lines[-1]]]
            )
        line_ending = self.pick(["\n", "\r\n"])
        return (
            self.pick(["", BOM])
            + line_ending.join(lines)
            + self.pick(["", line_ending])
        )

    def drop_files(self, airings: list[dict]) -> list[dict]:
        bodies = {}
        for n in [*range(0, 48, 3), *range(50, 60)]:
            name = f"S_All_6_{n}.txt"
            existing_rows = [row for row in airings if row["file_name"] == name][2:]
            bodies[name] = self.body(
                existing_rows + [self.row(FEED_COLUMNS) for _ in range(9)]
            )
        for size in (400, 401, 500, 501):
            for row_count in (0, 1, 2):
                text = (
                    "Product\tStation\tAir Date\n" + "DUX\tQAAA\t6/1/2026\n" * row_count
                )
                bodies[f"S_All_6_{size}_{row_count}.txt"] = text.ljust(size)
        for name in (
            "S_All_6_.txt",
            "S_All_6_a b+%20[é].txt",
            "s_all_6_1.TXT",
            "S_All_6_1.txt~",
        ):
            bodies[name] = self.body([self.row(FEED_COLUMNS) for _ in range(9)])
        bodies["S_All_6_1.txt"] = ""
        bodies["S_All_6_bom.txt"] = BOM
        bodies["S_All_6_headless.txt"] = "\n" + bodies["S_All_6_50.txt"]
        bodies["S_All_6_twice.txt"] = "Product\tNote\tNote \n" + "DUX\ta\tb\n" * 60
        mtimes = [
            *(LATEST_TIMESTAMP,) * 6,
            *(LATEST_TIMESTAMP - timedelta(seconds=s) for s in (86_400, 86_401)),
            None,
        ]
        return [
            {
                "file_name": name,
                "size_bytes": self.pick([len(body.encode())] * 5 + [None, 501]),
                "modified_at": (
                    self.pick(mtimes) if name.endswith("txt") else datetime(2027, 1, 1)
                ),
                "body": body,
            }
            for name, body in bodies.items()
        ]

    def held_files(self) -> list[dict]:
        cutoff = datetime(2026, 6, 10)
        times = [
            cutoff,
            cutoff + timedelta(microseconds=1),
            cutoff - timedelta(days=30),
            LATEST_TIMESTAMP,
        ]
        file_names = [f"S_All_6_{n}.txt" for n in range(50) if n % 7 != 6] + [
            "notes.txt"
        ]
        sizes = [0, 500, 501, 9000]
        return [
            {
                "file_name": name,
                "size_bytes": self.pick(sizes),
                "received_at": self.pick(times),
            }
            for name in file_names
        ]

    def roster(self) -> list[dict]:
        stations = [
            "QAAA",
            "QAAA",
            "QBBB",
            "QCCC",
            "QDDD",
            "QMUTE",
            "QAAA ",
            "Q40",
            "",
            None,
            None,
        ]
        rows = [self.row(ROSTER_COLUMNS) | {"station": station} for station in stations]
        rows[0] |= {"affiliation": "NVQ", "sta_type": "Primary"}
        return [
            *rows,
            rows[2],
            rows[3] | {"mkt_type": "other"},
            dict.fromkeys(ROSTER_COLUMNS),
        ]

    def roster_changes(self) -> list[dict]:
        midnight = datetime(2026, 6, 2)
        times = [
            midnight + timedelta(days=d, microseconds=m)
            for d in (-9, 0, 5)
            for m in (0, 1)
        ]
        rename_chain = [("QOLD", "Q0"), *((f"Q{n}", f"Q{n + 1}") for n in range(40))]
        cycles = [
            ("QL1", "QL2"),
            ("QL2", "QL3"),
            ("QL3", "QL1"),
            ("QTAIL", "QL1"),
            ("QX", "QX"),
        ]
        change_events = [("put", *pair) for pair in rename_chain + cycles]
        change_events += [
            (
                self.pick(["put", "put", "drop", "PUT", None]),
                self.pick([None, "QOFF"]),
                station,
            )
            for station in STATIONS * 2
        ]
        rows = [
            self.row(ROSTER_COLUMNS)
            | {
                "change_id": n,
                "changed_at": self.pick(times),
                "change_kind": change_kind,
            }
            | {"former_station": former_station, "station": station}
            for n, (change_kind, former_station, station) in enumerate(change_events)
        ]
        return self.random.sample(rows + rows[::5], len(rows + rows[::5]))


def write_adversarial_tables(data_dir: Path, seed: int = 1) -> None:
    """Write all edge-case tables. The output is deterministic for a given seed."""
    generator = _TableGenerator(seed)
    airings = generator.airings()
    prime_daypart = {
        "network": "NVQ",
        "time_zone": "ET",
        "air_day": "Mon",
        "daypart": "Prime",
    }
    write_tables(
        data_dir,
        airings=airings,
        drop_files=generator.drop_files(airings),
        held_files=generator.held_files(),
        roster=generator.roster(),
        roster_changes=generator.roster_changes(),
        dayparts=generator.lines(
            300,
            prime_daypart | {"start_time": "20:00", "end_time": "20:15"},
            network=NETWORKS[6:9] + NETWORKS[10:],
            time_zone=ZONES,
            air_day=DAYS,
            start_time=TIMES,
            end_time=TIMES,
            daypart=["Prime", "Access", "Late News"] * 9 + TEXTS,
        ),
        station_owners=generator.lines(12, station=STATIONS, group_owner=OWNERS),
        markets=generator.lines(
            12,
            {"market_code": "1", "time_zone": "ET"},
            market_code=MARKETS[5:],
            time_zone=ZONES,
        ),
        weekbreaks=generator.lines(
            12,
            {"air_day": " Mon", "weekbreak": "Weekday", "day_num": "1\t"},
            air_day=DAYS[5:],
            weekbreak=TEXTS,
            day_num=["+1", "01", "1.0", "0", "-3", "99999999999999999999", "", None],
        ),
        product_translations=generator.lines(
            6,
            {"product": "DUX ", "show_name": 'Dr. `Kiln`, "Live"'},
            {"product": "KEL", "show_name": 'DR. `KILN`, "LIVE"'},
            product=PRODUCTS,
            show_name=TEXTS,
        ),
        tracked_products=[
            {"product": code, "added_on": date(2026, 6, 7 + (code in ("MOB", "JIB")))}
            for code in TRACKED
        ],
    )
