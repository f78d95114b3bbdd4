"""Generate a small edge-case dataset of ties, duplicates, boundary values and malformed records.

All data is synthetic, including the corrupted lines and responses.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.made_up import csv_header, line, make_trip, write_trips
from triplake.feeds import GREEN, YELLOW, Feed

# Reporting period boundaries, a timestamp in a DST gap, and far-past and far-future outliers.
_PARQUET_TIMES = {
    YELLOW: "2024-02-29T23:59:59 2024-03-01T00:00 2024-03-10T02:30 2024-03-15T23:59:59 "
    "2024-03-16T00:00 2024-05-31T23:59:59 2024-06-01T00:00 2071-03-08T12:00",
    GREEN: "2025-10-31T23:59:59 2025-11-01T00:00 2025-11-17T23:59:59 2025-11-18T00:00 "
    "2025-11-18T23:59:59 2025-11-19T00:00 2025-11-30T23:59:59 2025-12-01T00:00 1969-12-31T23:00",
}
_CSV_TIMES = (
    "2019-05-31T23:59:59 2019-06-01T00:00 2019-06-30T23:59:59 2020-02-29T10:00 2020-03-08T02:30 "
    "2020-12-31T23:59:59 2021-01-01T00:00"
)
_PARQUET_MONTHS = {YELLOW: "2024-02 2024-03 2024-06", GREEN: "2025-09 2025-11 2025-12"}
_ROUTES = [
    (1, 23),
    (12, 3),
    (1, 1),
    (3, 30),
    (30, 12),
    (31, 40),
    (99, 41),
    (None, 99),
    (23, None),
]
_BRANDS = [
    "A",
    "a",
    "A ",
    "",
    "N/A",
    'É"\\\n',
    ":7:",
    "[x]",
    None,
    7,
    True,
    {"z": 1, "a": []},
]

ZONES = [
    (1, "North", "East Larkmoor North"),
    (3, "North", "east larkmoor north"),
    (12, "South", "East Larkmoor North"),
    (23, None, 'The "Yards", Upper '),
    (30, "N/A", None),
    (31, "", None),
    (40, "South", "Évrasse"),
    (41, "South", "Évrasse"),
]
_ZONE_LINES = [
    '"LocationID","Borough","Zone"',
    '1,"North","An older name"',
    '1,"North","East Larkmoor North"',
    '3,North,"East larkmoor north"',
    '"23",,"The ""Yards"", Upper "',
    '30,"",N/A',
    '31,"N/A","n/a"',
    '40,"South"',
    '41,"South","Évrasse",',
    '4.5,"South","No integer"',
    "",
    '99," West ","Back\\slash"',
]
_INVALID_VALUES = {
    "vendorid": ["1.0", "+1", " 1", "1234567890", "x"],
    "pickup": [
        "2019-02-29 10:00:00",
        "2019-06-01 24:00:00",
        "2019-06-01T10:00:00",
        "2019-06-01",
    ],
    "fare_amount": ["1e3", "8.", "8.125", "$8", "NaN", "-"],
    "congestion_surcharge": ["2.5 ", "٢"],
}
_INVALID_RESPONSE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>down</html>",
    '{"products": [{"brand": "Cut',
    '{"products": [{"brand": "A"}], "pull_count": 1} trailing',
    '{"products": {"brand": "A"}, "Pull_Count": 2}',
    '{"nested": {"products": [{"brand": "A"}], "pull_count": 3}}',
]


def write(data_dir: Path, seed: int) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    for feed in (YELLOW, GREEN):
        filenames = [
            feed.file_name(month, "parquet") for month in _PARQUET_MONTHS[feed].split()
        ]
        trip_fields = _generate_trip_fields(rng, _PARQUET_TIMES[feed], 400)
        trips = [
            make_trip(feed, filename=rng.choice(filenames), **values)
            for values in trip_fields
        ]
        write_trips(data_dir / f"{feed.name}_trips.parquet", trips, feed)
        _table(
            data_dir,
            f"{feed.name}_csv_lines",
            "line_id filename line",
            _csv_lines(rng, feed),
        )

    manifest_rows = [
        ("yellow", "2021", "02"),
        ("green", "2021", "01"),
        ("yellow", "2021", "01"),
    ]
    manifest_rows += [
        ("yellow", "2021", "02"),
        ("green", "2020", "04"),
        ("green", "2030", "01"),
    ]
    tables = {
        "zones": ("locationid borough zone", ZONES),
        "zone_csv_lines": ("line_id line", list(enumerate(_ZONE_LINES))),
        "backfill_manifest": ("entry_id taxi year month", _add_row_ids(manifest_rows)),
        "product_pages": (
            "page_id fetched_at body",
            _add_row_ids(_generate_pages(rng)),
        ),
        "registry_responses": (
            "response_id image_name fetched_at body",
            _add_row_ids(_generate_pulls(rng)),
        ),
        "release_notes": (
            "note_id url fetched_at text",
            _add_row_ids(_generate_notes(rng)),
        ),
        "questions": (
            "question_id system_message prompt",
            _add_row_ids(_generate_questions(rng)),
        ),
    }
    for name, (columns, rows) in tables.items():
        _table(data_dir, name, columns, rng.sample(rows, len(rows)))
    first_delivery = pq.read_table(data_dir / "yellow_csv_lines.parquet").to_pylist()
    _table(
        data_dir,
        "yellow_redelivered_lines",
        "line_id filename line",
        _generate_redelivered_lines(rng, first_delivery),
    )
    return str(data_dir)


def _table(data_dir: Path, name: str, columns: str, rows: list[tuple]) -> None:
    table = pa.table(list(map(list, zip(*rows, strict=True))), names=columns.split())
    pq.write_table(table, data_dir / f"{name}.parquet")


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def _generate_trip_fields(rng: random.Random, iso_times: str, count: int) -> list[dict]:
    timestamps = [datetime.fromisoformat(text) for text in iso_times.split()]

    def random_trip() -> dict:
        pickup_time = rng.choice(timestamps)
        pickup_zone, dropoff_zone = rng.choice(_ROUTES)
        return {
            "vendorid": rng.choice([1, 1, 2, 7, None]),
            "pickup": rng.choice([pickup_time, pickup_time, pickup_time, None]),
            "dropoff": rng.choice(
                [pickup_time, pickup_time + timedelta(minutes=40), timestamps[0], None]
            ),
            "pulocationid": pickup_zone,
            "dolocationid": dropoff_zone,
            "passenger_count": rng.choice([0, 3, None]),
            "trip_distance": rng.choice(
                [0.0, 1.0, 1.01, 99.99, 100.0, -0.5, 12000000.25, None]
            ),
            "ratecodeid": rng.choice([1, 1, 99, None]),
            "store_and_fwd_flag": rng.choice(["Y", "y", "N", None]),
            "payment_type": rng.choice([0, 1, 1, 2, 6, 9, None]),
            "fare_amount": rng.choice([0.0, 8.0, -8.0, 10.5, None]),
            "tip_amount": rng.choice([0.0, 0.1, 2.0, None]),
            "total_amount": rng.choice([0.1, 0.2, 10.0, -10.0, None]),
            "trip_type": rng.choice([1, None]),
        }

    trip_pool = [random_trip() for _ in range(count * 3 // 4)]
    return rng.choices(trip_pool, k=count)


def _csv_lines(rng: random.Random, feed: Feed) -> list[tuple]:
    valid_lines = [
        line(feed, **values) for values in _generate_trip_fields(rng, _CSV_TIMES, 150)
    ]
    valid_lines += [
        text.replace(",8.0,", ",8,").replace(",0.1,", ",.10,")
        for text in valid_lines[:60]
    ]
    extra_field_lines = [
        f"{text},{extra}" for text in valid_lines[:4] for extra in ("", "0", "x" * 3000)
    ]
    invalid_lines = [
        line(feed, **{name: value})
        for name, values in _INVALID_VALUES.items()
        for value in values
    ]
    invalid_lines += [
        valid_lines[0].rpartition(",")[0],
        " ",
        f"{invalid_lines[0]},surplus",
    ]
    lines_by_month = {
        "2019-06": [
            csv_header(feed),
            *rng.choices(valid_lines, k=60),
            "",
            csv_header(feed),
        ],
        "2019-07": [f"{csv_header(feed)},fee", *extra_field_lines],
        "2020-04": [csv_header(feed)],
        "2020-12": rng.choices(valid_lines, k=60),
        "2021-01": [
            csv_header(feed),
            *rng.sample(
                [*valid_lines[:60], *extra_field_lines, *invalid_lines, ""], 90
            ),
        ],
        "2021-02": ["", csv_header(feed), *rng.choices(valid_lines, k=60)],
    }
    rows, line_id = [], -5
    for month, lines in reversed(lines_by_month.items()):
        for text in lines:
            line_id += rng.choice([1, 1, 7, 20_000, 2**40])
            rows.append((line_id, feed.file_name(month, "csv.gz"), text))
    return rng.sample(rows, len(rows))


def _generate_redelivered_lines(rng: random.Random, first: list[dict]) -> list[tuple]:
    redelivered = []
    for row in first:
        filename, text = row["filename"], row["line"]
        corrected = text.replace(",2.0,", ",3.0,")
        reformatted = text.replace(",8.0,", ",8.00,")
        versions = rng.choice(
            [[text]] * 4 + [[], [text, text], [corrected], [reformatted]]
        )
        redelivered += [
            (filename, version) for version in versions if "2019-07" not in filename
        ]
        new_trip = rng.choice([f"9{text}", text])
        redelivered += [
            (YELLOW.file_name(month, "csv.gz"), new_trip)
            for month in ("2020-12", "2021-05")
        ]
    return _add_row_ids(redelivered)


def _random_fetch_time(rng: random.Random) -> datetime:
    return datetime(2025, 3, 9, rng.choice([1, 2, 3]), 30)


def _generate_pages(rng: random.Random) -> list[tuple]:
    field_choices = {
        "brand": _BRANDS,
        "price": [1.005, 0.125, 2, -3.335, "9.5", "free", None, [1.5]],
        "title": ["Lamp", "{}", None],
        "Brand": ["other case"],
        "accessory": [{"brand": "nested", "price": 1}],
    }

    def random_product() -> object:
        fields = {
            key: rng.choice(values)
            for key, values in field_choices.items()
            if rng.random() < 0.7
        }
        return rng.choice(
            [fields] * 12 + [{}, None, 3, '{"brand": "in a string"}', [fields]]
        )

    def random_body() -> str:
        products = [random_product() for _ in range(rng.randrange(8))]
        json_options = {
            "indent": rng.choice([None, 2]),
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps({"total": 1, "products": products}, **json_options)

    return [
        (_random_fetch_time(rng), body)
        for body in [random_body() for _ in range(25)] + _INVALID_RESPONSE_BODIES
    ]


def _generate_pulls(rng: random.Random) -> list[tuple]:
    counts = [
        5,
        6,
        2**40,
        2**63 - 1,
        2**63,
        -1,
        1.5,
        "12",
        "",
        None,
        True,
        {"b": 1, "a": [2]},
    ]
    bodies = [json.dumps({"pull_count": count}, indent=1) for count in counts * 2]
    rows = [
        (rng.choice("aAbc"), _random_fetch_time(rng), body)
        for body in [*bodies, "{}", *_INVALID_RESPONSE_BODIES]
    ]
    return [*rows, ("never answered", _random_fetch_time(rng), None)]


def _random_text(rng: random.Random) -> str | None:
    words = [
        "alpha",
        "ALPHA",
        "beta",
        "v2",
        "größe",
        "Kelvin",
        "İstanbul",
        "a_b",
        "delta",
    ]
    text = rng.choice([" ", "\n\t", " - "]).join(
        rng.choices(words, k=rng.randint(1, 4))
    )
    return rng.choice([text] * 9 + [None, "", " é! "])


def _generate_notes(rng: random.Random) -> list[tuple]:
    return [
        (f"notes/{rng.randrange(25)}", _random_fetch_time(rng), _random_text(rng))
        for _ in range(60)
    ]


def _generate_questions(rng: random.Random) -> list[tuple]:
    questions = [
        (rng.choice(["Be brief.", "", None]), _random_text(rng)) for _ in range(20)
    ]
    return [*questions, (None, None), ("Be brief.", "unheardof")]
