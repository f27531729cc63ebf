"""A small synthetic retail dataset with frequent edge cases and data quality issues.

The data is skewed: one receipt and one loyalty card each account for a third of the lines. Every
column has nulls, rows and keys are duplicated, and timestamps fall on window boundaries, around
midnight and around a daylight-saving gap.
"""

import datetime as dt
import random

from tests.support import make_archive_rows, at
from tillwise.sources.exports import EXPORT_NAMES
from tillwise.sources.schemas import RECORD_SCHEMAS

SKEWED_RECEIPT_ID = 2**62
GUEST_CARD = 7

PRODUCTS = [
    (1, "SOFAS", "LARGE", "SOFA.1", 999.95, 400.1),
    (1, "SOFAS", "LARGE", "SOFA.1", 999.95, 400.1),
    (2, "BEDS", "LARGE", "BED.1", 500.0, -20.5),
    (3, None, "LARGE", "ODD.1", 310.1, None),
    (4, "Sofas", "LARGE", None, None, 12.0),
    (5, "LAMPS", "LARGE", "LAMP.XL", 80.0, 30.0),
    (6, "TABLES", "LARGE", "BOTH.1", 120.0, 50.0),
    (6, "DECOR", "SMALL", "BOTH.2", 1.15, 0.35),
    (10, "LAMPS", "SMALL", "LAMP.1", 19.99, 8.0),
    (10, "LAMPS", "SMALL", "LAMP.1", 21.99, 9.0),
    (11, "DECOR", "SMALL", 'A, "B"', 0.0, -1.15),
    (12, "DÉCOR ", "SMALL", "DECO.2", 4.35, 1.1),
    (13, "KITCHENWARE", None, "PAN.1", 12.5, 5.0),
    (14, "KITCHENWARE", "SMALL", "PAN.2", None, None),
    (15, None, "SMALL", "ODD.2", 7.07, 2.0),
    (15, "TEXTILES", "SMALL", "ODD.3", 8.2, 2.0),
    (16, "CHAIRS", "SMALL", "SEAT.1", 45.0, 20.0),
    (17, "STORAGE", "small", "BOX.1", 9.0, 3.0),
    (18, "SERVICES", "SERVICE", "VAN.1", 49.0, 49.0),
    (19, "STORAGE", "SMALL", "UNSOLD.1", 5.0, 1.0),
    (None, "CHAIRS", "SMALL", "DRAFT.1", 30.0, 10.0),
]
MEMBERS = [(GUEST_CARD, None, None), (100, 9999.9, 0), (999, 3.0, 2)] + [
    (loyalty_id, loyalty_id % 13 * 1.5 or None, loyalty_id % 5 or None)
    for loyalty_id in range(101, 120)
]
CAMPAIGNS = [
    ("LAMPS", "2026-03-07", "2026-03-08", "SAVE"),
    ("LAMPS", "2026-03-08", "2026-03-08", None),
    ("DECOR", "2026-01-01", "2026-01-10", "SAVE"),
    ("DECOR", "2026-03-09", "2026-03-07", "SAVE"),
    ("CHAIRS", "2030-01-01", "2030-01-02", "SAVE"),
    ("lamps", "2020-01-01", "2030-01-01", "SAVE"),
    ("TEXTILES", "2026-3-7", "2026-03-09", "SAVE"),
    ("TEXTILES", " 2026-03-07", "2026-03-09", "SAVE"),
    ("STORAGE", "2026-02-01", "2026-02-30", "SAVE"),
    (None, "2026-03-07", "2026-03-08", "SAVE"),
    ("KITCHENWARE", "2026-03-07", None, "SAVE"),
]

_DAYS = ["2026-01-10", "2026-01-11", "2026-03-07", "2026-03-08", "2026-03-09"]
_TIMES = ["00:30:00", "02:15:00", "13:59:59", "14:00:00", "22:30:00"]
_SCAN_DELAYS = [0, 0, 0, 0.4, 0.9, -0.1, -1, 61, 7199, 7200, 7200.9, 7201, 20000]
_MEAL_DELAYS = [
    -3600,
    -30,
    -29,
    0,
    0.5,
    1829,
    1830,
    3629,
    3630,
    7229,
    7230,
    10829,
    10830,
]
_MENUS = ["SOUP", "soup; Soup ;;CRÈME", "crème;CREME", "抹茶;TEA", "", " ; ", "TEA,HOT"]
_MALFORMED_VALUES = [
    "",
    "n/a",
    "12x",
    "1e3",
    "1 2",
    "9" * 20,
    "12,50",
    "2026-02-30 10:00:00",
    "٣",
]


def tables(seed=1):
    """Generate rows for all ten tables of a data directory, keyed by table name."""
    rng = random.Random(seed)
    typed = {
        "receipt_lines": _generate_receipt_lines(rng),
        "products": PRODUCTS,
        "loyalty_members": MEMBERS,
        "restaurant_orders": _orders(rng),
        "campaigns": CAMPAIGNS,
    }
    return typed | {
        f"{EXPORT_NAMES[name]}_csv": _make_corrupted_export(rng, name, typed[name])
        for name in typed
    }


def _generate_receipt_lines(rng):
    product_ids = sorted({row[0] for row in PRODUCTS} - {None, 19}) + [404]
    rows = []
    for n in range(-5, 300):
        receipt_id = SKEWED_RECEIPT_ID if rng.random() < 1 / 3 else n
        store_id = rng.choice([1, 2, 3])
        start_ts = _random_timestamp(rng)
        loyalty_id = _random_card(rng)
        for _ in range(rng.randint(1, 5)):
            ts = start_ts + dt.timedelta(seconds=rng.choice(_SCAN_DELAYS))
            if rng.random() < 0.1:
                store_id = rng.choice([1, 2, 3])
                loyalty_id = _random_card(rng)
            line = [
                receipt_id,
                store_id,
                ts,
                loyalty_id,
                rng.choice(product_ids),
                rng.choice([1, 1, 1, 2, 5, 0, -1]),
            ]
            rows += [
                (*_with_nulls(rng, line), _random_load_time(rng, ts))
            ] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _orders(rng):
    rows = []
    for _ in range(200):
        ts = _random_timestamp(rng) + dt.timedelta(seconds=rng.choice(_MEAL_DELAYS))
        basket_value = rng.choice([0.0, -4.5, 1.01, 12.35, rng.randint(1, 5000) / 100])
        order = _with_nulls(
            rng,
            [
                rng.choice([1, 2, 3]),
                ts,
                _random_card(rng),
                rng.choice(_MENUS),
                basket_value,
            ],
        )
        rows += [
            (rng.randint(1, 120), *order, _random_load_time(rng, ts))
        ] * rng.choice([1, 1, 1, 2])
    return rows


def _make_corrupted_export(rng, table_name, rows):
    """Return archive rows for a table exported as two deliberately corrupted CSV files."""
    header = ",".join(RECORD_SCHEMAS[table_name].names)

    def format_field(value):
        if isinstance(value, dt.datetime):
            value = value.isoformat(rng.choice("T "), "seconds")
        text = (
            rng.choice(_MALFORMED_VALUES)
            if rng.random() < 0.02
            else "" if value is None else str(value)
        )
        if "," in text or '"' in text or rng.random() < 0.05:
            return '"' + text.replace('"', '""') + '"'
        return f" {text} " if rng.random() < 0.03 else text

    lines = [
        ",".join(map(format_field, row[: len(RECORD_SCHEMAS[table_name])]))
        for row in rows
    ]
    lines += ["", "  ", header, "#end of export", "1,2", lines[0] + ",extra,fields"]
    rng.shuffle(lines)
    return make_archive_rows("a.csv", header, *lines[::2]) + make_archive_rows(
        "b ü+%.csv", header, *lines[1::2]
    )


def _random_timestamp(rng):
    return at(f"{rng.choice(_DAYS)} {rng.choice(_TIMES)}")


def _random_card(rng):
    return GUEST_CARD if rng.random() < 1 / 3 else rng.randint(100, 124)


def _random_load_time(rng, ts):
    hour_start = ts.replace(minute=0, second=0, microsecond=0)
    return hour_start + dt.timedelta(hours=rng.choice([1, 1, 1, 24, 25, 700, 1500]))


def _with_nulls(rng, values):
    return [None if rng.random() < 0.04 else value for value in values]
