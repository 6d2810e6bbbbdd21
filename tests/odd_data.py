"""Generate small random input tables with many ties, duplicates, nulls and edge-case strings."""

import datetime as dt
import json
from random import Random

from starshelf.sources import inputs
from starshelf.sources.tables import Table

HOT_ASIN = "0000000007"
ASINS = [
    HOT_ASIN,
    *(f"P{index:09d}" for index in range(36)),
    "p000000001",
    "Pé 1",
    "\U0001f381",
]
UNLISTED_ASINS = ["", "NEW0000001", "NEW0000002", "NEW0000003"]
USERS = ["", " U1", *(f"U{index}" for index in range(24))]
BRANDS = ["Acme", "ACME ", " acme", "Bolt", "12", "Söhne", "SÖHNE"]
ROOT_CATEGORIES = ["Cook's Pantry", "Cook's Pantry", "Toys", "007", "", None]
LEAF_CATEGORIES = ["a/b=c", "50% Off", "a%20b", "New: #1 ", "Café", "Toys", "", None]
RANK_KEYS = ["Toys", "Tools = Trades", "007", ""]
RELATIONS = ["also_bought", "also_viewed", "bought_together", "rare"]
DAYS = [
    dt.datetime.fromisoformat(day)
    for day in (
        "1970-01-01 2013-12-31 2014-03-31 2014-04-01 2014-04-07 2014-04-08 2014-04-29 2015-01-15"
        " 2015-04-01 2015-04-02 2015-06-02 2015-06-30"
    ).split()
]
LIVE_START = dt.datetime(2015, 7, 1)

_EDGE_CASE_RATING_LINES = [
    "",
    "user,item,rating,timestamp",
    "U1,P000000001,5.0",
    "U1,P000000001,NaN,1436000000",
    "U1,P000000001,1e30,1436000000",
    "U1,P000000001,4.0,1436000000000",
    "U1,P000000001,4.0,",
    "U2,P000000001, 4.99 ,-0.5",
    ",P000000002,-1.5,1.436e9,extra,fields",
    '"U3",P000000002,+.5,1436000000.9',
]


def tables(seed: int) -> dict[Table, list]:
    """Generate rows for all eight input tables."""
    rng = Random(seed)
    catalog = _catalog(rng)
    requested_asins = [*ASINS[:12], HOT_ASIN, None, "unknown", "x' OR '1'='1"]
    erasure_user_ids = ["U1", "U1", "U7", "u2", "", None, "x' OR '1'='1"]
    return {
        inputs.STAGED_CATALOG: catalog,
        inputs.STAGED_RATINGS: _generate_ratings(rng),
        inputs.RATING_LINES: _generate_rating_lines(rng),
        inputs.CATALOG_LINES: _generate_catalog_lines(rng),
        inputs.RATING_FEED: _generate_rating_events(rng),
        inputs.CATALOG_UPDATES: _generate_catalog_updates(rng),
        inputs.PRODUCT_REQUESTS: list(enumerate(requested_asins)),
        inputs.ERASURE_REQUESTS: list(enumerate(erasure_user_ids)),
    }


def _maybe_null(rng: Random, value: object, null_probability: float = 0.08) -> object:
    return None if rng.random() < null_probability else value


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _sample_rated_asin(rng: Random) -> str:
    """Sample an ASIN: about a third are the hot key, and three catalog ASINs are never sampled."""
    candidates = ASINS[:-6] + ASINS[-3:] + UNLISTED_ASINS
    return HOT_ASIN if rng.random() < 1 / 3 else rng.choice(candidates)


def _generate_catalog_record(rng: Random, asin: str | None) -> tuple:
    def sample_up_to(values: list, max_count: int) -> list:
        return rng.choices(values, k=rng.randint(0, max_count))

    related = {
        relation: _maybe_null(rng, sample_up_to([*ASINS, *UNLISTED_ASINS, None], 3))
        for relation in sample_up_to(RELATIONS, 4)
    }
    related["also_bought"] = sample_up_to(ASINS[:9], 12) + sample_up_to(
        [*ASINS, None], 2
    )
    sales_ranks = {
        key: _maybe_null(rng, rng.randint(1, 9)) for key in sample_up_to(RANK_KEYS, 4)
    }
    category_paths = [
        _maybe_null(rng, [root, *sample_up_to(LEAF_CATEGORIES, 2)])
        for root in sample_up_to(ROOT_CATEGORIES, 3)
    ]
    return (
        asin,
        _maybe_null(rng, rng.choice(["Kite", "Red Kettle", "Two\nlines", ""])),
        _maybe_null(rng, rng.choice([0.0, 1.5, 2.0, 9.99, 20.0, 999.0])),
        rng.choice(BRANDS),
        _maybe_null(rng, related),
        _maybe_null(rng, sales_ranks),
        _maybe_null(rng, category_paths + sample_up_to([[]], 1)),
    )


def _catalog(rng: Random) -> list:
    asins = [*ASINS, *ASINS[1:12:2], None, None]
    return _with_duplicates(
        rng, [_generate_catalog_record(rng, asin) for asin in asins]
    )


def _generate_ratings(rng: Random) -> list:
    stars = [-1, 0, 1, 2, 3, 4, 4, 5, 5, 5, 5, 10]
    rows = [
        (
            rng.choice(USERS),
            _sample_rated_asin(rng),
            rng.choice(stars),
            rng.choice(DAYS),
        )
        for _ in range(400)
    ]
    declining_ratings = [("U1", ASINS[2], 5, DAYS[1])] * 20 + [
        ("U2", ASINS[2], 1, DAYS[-1])
    ] * 20
    anonymous_only_ratings = [("", ASINS[-4], 3, DAYS[2])]
    return _with_duplicates(rng, rows + declining_ratings + anonymous_only_ratings)


def _generate_rating_lines(rng: Random) -> list:
    timestamps = [1435622400, 1435708799, 1435708800, 1436000000]
    lines = [
        f"{rng.choice([*USERS[:15], 'N1', 'N2'])},{_sample_rated_asin(rng)}"
        f",{rng.choice(['1.0', '4.7', '5', '6.0'])},{rng.choice(timestamps)}"
        for _ in range(120)
    ]
    file_names = ["a.csv", "b+c d.csv", "50%=x.csv", "007"]
    return [
        (3 * index, rng.choice(file_names), line)
        for index, line in enumerate(
            _with_duplicates(rng, lines + _EDGE_CASE_RATING_LINES)
        )
    ]


def _generate_catalog_lines(rng: Random) -> list:
    keys = ("asin", "title", "price", "brand", "related", "salesRank", "categories")
    lines = ["", "[1]", "{'asin': 'cut"]
    for asin in rng.choices([*ASINS[:12], *UNLISTED_ASINS[1:], None], k=30):
        record = dict(zip(keys, _generate_catalog_record(rng, asin)))
        record.update(
            rng.choice([{}, {}, {}, {"brand": " "}, {"brand": 12}, {"price": "9"}])
        )
        record.pop(rng.choice([*keys, *[None] * 30]), None)
        lines.append(rng.choice([repr, ascii, json.dumps])(record))
    return list(enumerate(_with_duplicates(rng, lines)))


def _generate_rating_events(rng: Random) -> list:
    delays = [
        dt.timedelta(seconds=s) for s in (-5, 1, 1, 1, 1, 1, 172_800, 172_801, 900_000)
    ]
    events = []
    for event_id in range(300):
        rated_at = LIVE_START + dt.timedelta(
            days=rng.choice([0, 0, 0, 1, 5]),
            minutes=15 * rng.randint(0, 30),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        values = (
            rng.choice(USERS[:8]),
            rng.choice(
                [
                    HOT_ASIN,
                    HOT_ASIN,
                    *ASINS[1:4],
                    *UNLISTED_ASINS[1:],
                    _sample_rated_asin(rng),
                ]
            ),
            rng.choice([-1.5, 1.0, 2.0, 2.5, 3.0, 5.0]),
            rated_at,
        )
        nullable_values = (_maybe_null(rng, value, 0.02) for value in values)
        events.append((event_id, *nullable_values, rated_at + rng.choice(delays)))
    return _with_duplicates(rng, events)


def _generate_catalog_updates(rng: Random) -> list:
    updates = []
    for update_id in range(70):
        asin = rng.choice([HOT_ASIN] * 5 + ASINS[1:8] + UNLISTED_ASINS[1:])
        crawled_at = LIVE_START + dt.timedelta(hours=12 * rng.randint(-3, 14))
        record = list(_generate_catalog_record(rng, asin))
        record[2] = rng.choice([None, 1.5, 1.5, 2.0])
        record[3] = rng.choice([None, " \x1c", *BRANDS])
        delisted = rng.random() < 0.2
        updates.append(
            (update_id, crawled_at, delisted, *([asin] if delisted else record))
        )
    return _with_duplicates(rng, updates)
