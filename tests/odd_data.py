"""Generators for small edge-case test tables. All rows and malformed values are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq

NEW_YORK = ZoneInfo("America/New_York")
WALL = pa.timestamp("us")
INSTANT = pa.timestamp("us", "UTC")
MONEY = pa.decimal128(9, 2)

TRIP_FIELDS = {
    "vendor_id": pa.int64(),
    "pickup_ts": WALL,
    "dropoff_ts": WALL,
    "passenger_count": pa.int32(),
    "rate_code": pa.int32(),
}
SCHEMAS = {
    "trip_lines": pa.schema(
        {"line_id": pa.int64(), "file_name": pa.string(), "line": pa.string()}
    ),
    "trip_records": pa.schema(
        {"seq": pa.int64(), "received_at": INSTANT}
        | TRIP_FIELDS
        | {
            "store_and_fwd": pa.string(),
            "pickup_zone_id": pa.int64(),
            "dropoff_zone_id": pa.int64(),
        }
        | {"payment_type": pa.int32()}
        | dict.fromkeys(
            [
                "trip_distance",
                "fare_amount",
                "tip_amount",
                "tolls_amount",
                "total_amount",
            ],
            MONEY,
        )
    ),
    "trip_corrections": pa.schema(
        {
            "correction_id": pa.int64(),
            "seq": pa.int64(),
            "issued_at": INSTANT,
            "change_kind": pa.string(),
        }
        | TRIP_FIELDS
        | {"note": pa.string()}
    ),
    "taxi_vendors": pa.schema({"vendor_id": pa.int64(), "vendor_name": pa.string()}),
    "taxi_zones": pa.schema(
        {
            "zone_id": pa.int64(),
            "zone_name": pa.string(),
            "district": pa.string(),
            "zone_kind": pa.string(),
        }
    ),
    "report_rules": pa.schema(
        {"rule_id": pa.int64(), "rule_name": pa.string()}
        | dict.fromkeys(
            [
                "min_passengers",
                "rate_code",
                "min_minutes",
                "window_minutes",
                "min_trips",
            ],
            pa.int32(),
        )
    ),
}

# Covers the evenings before both DST transitions, December's boundaries, a leap day, and the same hour weeks apart.
BUSY_NIGHTS = [
    datetime(2019, 11, 2, 22),
    datetime(2019, 11, 30, 16),
    datetime(2019, 12, 7, 16),
    datetime(2019, 12, 28, 16),
    datetime(2019, 12, 31, 15),
    datetime(2020, 2, 29, 21),
    datetime(2020, 3, 7, 23),
]
OUTLIER_PICKUPS = [
    datetime(1969, 12, 31, 18, 30),
    datetime(2009, 3, 8, 2, 30),
    datetime(2031, 11, 2, 1, 30),
]
VENDORS = [2, 2, 2, 1, 7, -3]
DURATIONS = [
    -4000,
    -0.5,
    0,
    0.25,
    600,
    1199,
    1199.999,
    1200,
    1200,
    1500,
    1800,
    2700,
    3600,
    43200,
    43201,
    90000,
    2e7,
]
INVALID_INTEGERS = [
    "",
    " 2",
    "2 ",
    "2.0",
    "two",
    "2147483648",
    "-2147483649",
    "٢",
    "+",
    '"2"',
    "2\r",
    "\ufeff2",
]
EDGE_CASE_INTEGERS = ["+2", "02", "-0", "2147483647", "-2147483648", "0000000000002"]
INVALID_TIMESTAMPS = [
    "",
    "2019-11-31 10:00:00",
    "2019-02-30 24:00:00",
    "2020-02-30 10:00:00",
    "2019-02-29 10:00:00",
    "2019-12-31 24:00:00",
    "9999-12-31 24:00:00",
    "2019-11-32 10:00:00",
    "2019-13-01 10:00:00",
    "2019-11-04 24:00:01",
    "2019-11-04 23:59:60",
    "0000-01-01 10:00:00",
    "2019-11-04T10:00:00",
    "2019-11-04 10:00:00.5",
    "2019-11-04 10:00:0Z",
    "2019-11-4 10:00:00",
    " 2019-11-04 10:00:00",
]
MALFORMED_LINES = [
    "",
    ",",
    ",,,,,,",
    "\ufeffvendor,pickup,dropoff",
    "1;2;3",
    "x" * 40_000,
    "a\nb",
    "😀,é",
    "1,2" + "," * 30,
]
FILE_NAMES = [
    "a.csv",
    "A.csv",
    "a.csv ",
    "",
    "../wk 1/é+%20=[*].csv",
    "_hidden",
    "n" * 300,
]


def _maybe_replace(probability, value, rng, replacement=None):
    return replacement if rng.random() < probability else value


def _generate_trip_fields(rng, nulls=0.03):
    offset = timedelta(
        minutes=15 * rng.randrange(28), seconds=rng.choice([0, 0, 0, -1, 1, 0.5, 433])
    )
    pickup = _maybe_replace(
        0.01, rng.choice(BUSY_NIGHTS) + offset, rng, rng.choice(OUTLIER_PICKUPS)
    )
    fields = {
        "vendor_id": rng.choice(VENDORS),
        "pickup_ts": pickup,
        "dropoff_ts": pickup + timedelta(seconds=rng.choice(DURATIONS)),
        "passenger_count": rng.choice([-1, 0, 1, 2, 2, 3, 6, 192]),
        "rate_code": rng.choice([1, 2, 2, 2, 99]),
    }
    return {name: _maybe_replace(nulls, value, rng) for name, value in fields.items()}


def _generate_records(rng):
    trips = []
    for _ in range(1200):
        trip = _generate_trip_fields(rng) | {
            "store_and_fwd": rng.choice(["N", "N", "N", "Y", "y", None]),
            "pickup_zone_id": rng.choice([1, 2, 3, 2**40, None]),
            "dropoff_zone_id": rng.choice([1, 2, 3, 4, 999, None]),
            "payment_type": rng.choice([1, 1, 2, None]),
            "trip_distance": rng.choice(
                [Decimal("-1"), Decimal("0"), Decimal("14.2"), None]
            ),
            "fare_amount": rng.choice(
                [
                    Decimal("0"),
                    Decimal("-5"),
                    Decimal("9.5"),
                    Decimal("9999999.99"),
                    None,
                ]
            ),
            "tip_amount": rng.choice(
                [Decimal("0.29"), Decimal("-1.15"), Decimal("9999999.99"), None]
            ),
        }
        trip["vendor_id"] = _maybe_replace(0.03, trip["vendor_id"], rng, 2**40)
        pickup = (
            trip["pickup_ts"]
            if trip["pickup_ts"] and 2019 <= trip["pickup_ts"].year <= 2020
            else BUSY_NIGHTS[2]
        )
        for _ in range(rng.choice([1] * 12 + [2, 3])):
            delay = timedelta(
                minutes=rng.choice(
                    [-30, 0, 180, 180, 180, 180, 195, 240, 360, 540, 3000]
                )
            )
            trips.append(
                trip
                | {
                    "received_at": pickup.replace(tzinfo=NEW_YORK).astimezone(
                        timezone.utc
                    )
                    + delay
                }
            )
    # Sequence numbers only approximate arrival order, and range from negative values to above 2**53.
    trips.sort(
        key=lambda trip: trip["received_at"] + timedelta(minutes=rng.randrange(20))
    )
    return [
        trip | {"seq": index * 3 - 500 + (2**60 if index > 1000 else 0)}
        for index, trip in enumerate(trips)
    ]


def _generate_corrections(rng, records):
    target_seqs = [trip["seq"] for trip in rng.sample(records, 150)] + [
        -499,
        10**9,
        10**9 + 1,
        None,
    ]
    issue_times = [
        None,
        *(datetime(2020, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)),
    ]
    change_kinds = ["upsert"] * 6 + ["void"] * 3 + ["UPSERT ", None]
    corrections = [
        {
            "correction_id": index - 20,
            "seq": rng.choice(target_seqs),
            "issued_at": rng.choice(issue_times),
        }
        | {"change_kind": rng.choice(change_kinds), "note": "checked"}
        | _generate_trip_fields(rng)
        for index in range(400)
    ]
    return corrections + rng.sample(corrections, 30)


def _generate_line(rng):
    trip = _generate_trip_fields(rng, nulls=0)
    timestamps = [
        trip[name].strftime("%Y-%m-%d %H:%M:%S") for name in ("pickup_ts", "dropoff_ts")
    ]
    fields = [
        str(trip["vendor_id"]),
        *timestamps,
        str(trip["passenger_count"]),
        "1.5",
        str(trip["rate_code"]),
        "N",
        "",
    ]
    for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
        position = rng.choice([0, 1, 2, 3, 5])
        fields[position] = rng.choice(
            INVALID_TIMESTAMPS
            if position in (1, 2)
            else INVALID_INTEGERS + EDGE_CASE_INTEGERS
        )
    return ",".join(fields[: rng.choice([8] * 10 + [6, 6, 5, 3, 2])])


def _generate_lines(rng):
    """Generate raw lines with files interleaved by ``line_id``. The first line is valid except for its BOM."""
    bom_line = "\ufeff2,2019-11-02 22:00:00,2019-11-02 23:00:00,3,1.5,2"
    lines = [
        bom_line,
        *(
            _maybe_replace(0.03, _generate_line(rng), rng, rng.choice(MALFORMED_LINES))
            for _ in range(1500)
        ),
    ]
    rows = [
        {"line_id": index * 7 - 100, "file_name": rng.choice(FILE_NAMES), "line": line}
        for index, line in enumerate(lines)
    ]
    return [*rows, {"line_id": 2**62, "file_name": "only junk", "line": ""}]


def generate_edge_case_tables(seed=7):
    """Return randomly ordered rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    records = _generate_records(rng)
    rules = [
        (1, "airport", 2, 2, None, 60, 1),
        (2, "long", None, None, 20, 180, 5),
        (3, "long", None, None, 0, 45, None),
        (-4, None, 0, None, -1, 10080, 0),
        (5, "nothing", None, 42, None, 60, 1),
        (6, "everything", None, None, None, 2**31 - 1, -1),
        (7, "draft", 1, None, None, None, 1),
        (8, "draft", None, None, None, 0, 1),
    ]
    tables = {
        "trip_records": records,
        "trip_corrections": _generate_corrections(rng, records),
        "trip_lines": _generate_lines(rng),
        "taxi_vendors": [
            {"vendor_id": vendor, "vendor_name": name}
            for vendor, name in [
                (1, ' "Côte", Ltd '),
                (2, "Twin"),
                (50, "Twin"),
                (51, None),
                (52, ""),
            ]
        ],
        "taxi_zones": [
            {"zone_id": zone, "zone_kind": kind}
            for zone, kind in enumerate([None, "airport", "Airport", "airport"])
        ],
        "report_rules": [
            dict(zip(SCHEMAS["report_rules"].names, rule)) for rule in rules
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(data_dir, tables):
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)
