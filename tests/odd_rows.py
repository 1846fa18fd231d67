"""Small tables of edge-case values. All data, including the malformed lines, is synthetic."""

import random

from routetally.schemas import ROUTE_COLUMNS
from tests.support import HEADER, timestamp_at

# The last two sort differently by code point than by UTF-16 code unit.
CODES = [
    None,
    "",
    " ",
    "\\N",
    "null",
    "AAA",
    "aaa",
    " AAA",
    "AAA ",
    "\tAAA",
    "AAA\xa0",
    "A,B",
    "#C",
    "ßx",
]
CODES += [
    "D",
    "E",
    "F",
    "G",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Q}",
    "\N{AIRPLANE DEPARTURE}",
]
IDS = [None, "", "\\N", "null", "101", "00101", " 101", "27", "7a", "7A", "AAA"]
COUNTRIES = {"101": "Ur", "27": "Ur", "7a": "ur", "": None, "null": "", "5": "Oz"}
AIRLINES = [None, "", "\\N", "XA", "xa", "#X"]
CODE_SHARES = [None, None, "Y", "y", " Y", "N", ""]
STOPS = [
    None,
    "0",
    "0",
    "0",
    "00",
    " 0",
    "1",
    "-1",
    "+1",
    "none",
    "99999999999",
    "\N{ARABIC-INDIC DIGIT ONE}",
]
EQUIPMENT = [
    None,
    "",
    "738",
    "738 738",
    "738,320",
    " 320,  \\N",
    "\\N",
    "a\tb",
    "320\\",
]

# Values that require quoting in CSV.
CSV_SPECIAL_VALUES = ['say "hi"', '"', "0\n", "a\r\nb", "a\rb", '\\"']

# Seconds around window, hour and two-hour block boundaries, and around a daylight saving time transition.
WINDOW_BOUNDARIES = [0, 60, 3600, 7200, 9000, 19800]
BOUNDARY_OFFSETS = [
    -61,
    -60,
    -25,
    -20,
    -15,
    -10,
    -5,
    -0.000001,
    0,
    0.000001,
    0.0005,
    1,
    5,
    7,
    10,
    14.999999,
    15,
    25,
    60,
]


def generate_tables(seed=7):
    rng = random.Random(seed)
    routes = _routes(rng)
    return {
        "routes": routes,
        "route_lines": list(enumerate(_lines(rng, 150))),
        "route_files": [
            (file_id, *file) for file_id, file in enumerate(_random_files(rng))
        ],
        "route_feed": _random_feed(rng, routes),
        "airports": [
            (
                airport_id,
                "X",
                rng.choice([None, 'A "B", C']),
                rng.choice([None, "Ax"]),
                country,
            )
            for airport_id, country in COUNTRIES.items()
        ],
        "events": [
            (
                index // 2,
                timestamp and timestamp.replace(tzinfo=None),
                rng.choice(CODES[:7]),
            )
            for index, timestamp in enumerate(
                _random_timestamp(rng, WINDOW_BOUNDARIES) for _ in range(120)
            )
        ],
        "lineitem": [
            (1, rng.choice([None, 1]), rng.choice([None, *range(16)]))
            for _ in range(50)
        ],
        "supplier": [(key, rng.choice([None, "a", "b"])) for key in range(2, 18)],
    }


def _random_route(rng):
    source = (
        ("AAA", "101") if rng.random() < 0.34 else (rng.choice(CODES), rng.choice(IDS))
    )
    value_pools = (CODES, IDS, CODE_SHARES, STOPS, EQUIPMENT)
    return (
        rng.choice(AIRLINES),
        rng.choice(IDS[:3]),
        *source,
        *map(rng.choice, value_pools),
    )


def _routes(rng):
    routes = [_random_route(rng) for _ in range(250)]
    routes += [(*_random_route(rng)[:7], value, value) for value in CSV_SPECIAL_VALUES]
    chain = [
        ("XA", "1", f"K{n}", f"k{n // 2}", f"K{n + 1}", "27", None, "0", "738")
        for n in range(5)
    ]
    bridge_edge = ("XA", "1", "D", "5", "K2", "27", None, "0", "738")
    isolated_edge = ("XA", "1", "Y", "y", "Z", "z", None, "0", "738")
    lowercase_null_markers = [
        ("XA", "1", *key, "D", "5", None, "0", "738")
        for key in [("\\n", "5"), ("L", "\\n")]
    ]
    return [
        *routes,
        *rng.choices(routes, k=30),
        *chain,
        bridge_edge,
        isolated_edge,
        *lowercase_null_markers,
        (None,) * 9,
        ROUTE_COLUMNS,
    ]


def _random_line(rng):
    quote_all = rng.random() < 0.2
    fields = [
        f'"{value or ""}"' if quote_all or "," in (value or "") else value or ""
        for value in _random_route(rng)
    ]
    return ",".join((fields + ["more", ""])[: rng.choice([9] * 8 + [1, 3, 5, 10, 11])])


def _lines(rng, count):
    malformed = [
        "",
        "   ",
        "\t\x01",
        ",,,,,,,,",
        "a;b;c",
        HEADER,
        HEADER.replace(",", " , "),
    ]
    malformed += ["\xa0", "x,1,A\rB,1,C,2,,0,7"]
    lines = [_random_line(rng) for _ in range(count)]
    return rng.sample(
        lines + lines[:3] + malformed, k=count + min(3, count) + len(malformed)
    )


def _random_files(rng):
    headers = [
        HEADER,
        HEADER,
        ",".join(f'"{name}"' for name in ROUTE_COLUMNS),
        ",".join(reversed(ROUTE_COLUMNS)),
        f"remark,{HEADER},",
        f"{HEADER},stops",
        HEADER.removesuffix(",equipment"),
        HEADER.upper(),
        f" {HEADER}",
    ]
    texts = [
        rng.choice(["\n", "\r\n"]).join([" ", header, *_lines(rng, 6)])
        for header in headers
    ]
    texts += [
        "",
        "\r\n \n",
        HEADER,
        f"{HEADER}\r\n{_random_line(rng)}\r\n",
        _random_line(rng),
    ]
    return [("a.csv", text) for text in texts] + [
        (name, texts[0]) for name in ("a.CSV", "a.csv.tmp", "csv")
    ]


def _random_timestamp(rng, boundaries):
    return (
        None
        if rng.random() < 0.05
        else timestamp_at(rng.choice(boundaries) + rng.choice(BOUNDARY_OFFSETS))
    )


def _random_feed(rng, routes):
    # Delivery numbers have gaps and sort differently as strings. The first delivery has only null timestamps.
    rows = [(-1, None, *_random_route(rng)) for _ in range(3)]
    for delivery_no, boundaries in [
        (2, [0, 60]),
        (9, [0, 60, 60, 660]),
        (10, [60, 660, *WINDOW_BOUNDARIES]),
    ]:
        new_rows = [
            (
                _random_timestamp(rng, boundaries),
                *rng.choice([_random_route(rng), rng.choice(routes)]),
            )
            for _ in range(200)
        ]
        duplicate_rows = [row[1:] for row in rng.choices(rows, k=15)] + rng.choices(
            new_rows, k=5
        )
        rows += [(delivery_no, *row) for row in new_rows + duplicate_rows]
    rng.shuffle(rows)
    return [(record_id, *row) for record_id, row in enumerate(rows)]
