"""A synthetic dataset of nine products and nine ratings, small enough to verify by hand."""

from pathlib import Path

from tests.support import write_lines


def _make_catalog_line(
    asin: str, price: float | None, without: str = "", **overrides: object
) -> str:
    record = {
        "asin": asin,
        "title": "Café",
        "price": price,
        "brand": "Acme",
        "imUrl": "x",
    }
    record |= {"related": {}, "salesRank": {}, "categories": []} | overrides
    record.pop(without, None)
    return ascii(record)


CATALOG = [
    _make_catalog_line(
        "P1",
        30.0,
        related={"also_bought": ["P2", "P3", "P2", "PX"], "also_viewed": ["P2", "P4"]},
        salesRank={"Games": 50, "Books": 500},
        categories=[["Toys", "Kites"], ["Toys", "Tops"]],
    ),
    _make_catalog_line(
        "P2",
        10.0,
        brand=" Bolt ",
        salesRank={"Games": 10},
        categories=[["Toys", "Kites"]],
    ),
    _make_catalog_line(
        "P3",
        30.0,
        brand="12",
        related={"bought_together": ["P1"]},
        salesRank={"Books": 100},
        categories=[["Toys"]],
    ),
    _make_catalog_line("P4", 5.0, categories=[[""]]),
    _make_catalog_line(
        "P5",
        1.0,
        related={"also_viewed": ["P1", "PX"]},
        salesRank={"Books": 1},
        categories=[["Toys"]],
    ),
    _make_catalog_line("P6", None, salesRank={"Books": 900}),
    _make_catalog_line("P7", 2.0, without="price"),
    _make_catalog_line("P8", 2.0, brand="\t"),
    _make_catalog_line("P9", 2.0, brand=12),
]

# The first two timestamps straddle the start of April 2014; the next two are in January 2015.
RATINGS = [
    "U1,P1,4.7,1396310400",
    "U2,P1,2.0,1396310399",
    "U1,P2,5.0,1420070400",
    "U1,P2,5.0,1420070400",
    "U2,P3,3.0,1404172800,extra",
    "U3,P4,4.0,1404172800",
    "U3,P6,1.0,1372636800",
    "U3,P7,5.0,1404172800",
    "U4,PX,5.0,1404172800",
]


def write_source_files(output_dir: Path) -> tuple[str, str]:
    """Write the source files and return the ratings and catalog path patterns."""
    write_lines(output_dir / "ratings_1.csv", RATINGS[:4])
    write_lines(output_dir / "ratings_2.csv", RATINGS[4:])
    return f"{output_dir}/ratings_*.csv", write_lines(
        output_dir / "catalog.txt", CATALOG
    )
