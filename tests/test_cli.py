import pytest

from starshelf.cli import main
from starshelf.registry import entry_points
from tests import example
from tests.support import to_multiset, write_lines


@pytest.fixture(scope="module")
def warehouse_root(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    ratings_path, catalog_path = example.write_source_files(base_dir)
    assert (
        main(
            [
                "load",
                "--ratings",
                ratings_path,
                "--catalog",
                catalog_path,
                "--root",
                f"{base_dir}/wh",
            ]
        )
        == 0
    )
    return f"{base_dir}/wh"


def parse_printed_rows(capsys):
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    header, *rows = ([cell.strip() for cell in line.split("|")] for line in lines)
    return [dict(zip(header, row)) for row in rows]


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["recommend", "cheaper_related", "P1"], ["P2", "P4", "P2"]),
        (["rank", "worst_selling_products", "--show", "2"], ["P6", "P3"]),
        (
            ["sql", "SELECT asin FROM product_sales_rank_staging WHERE sales_rank = 1"],
            ["P5"],
        ),
        (["rank-since", "most_reviewed_since", "2015", "1"], ["P2"]),
        (
            [
                "sql",
                "SELECT asin FROM product_dimension WHERE brand = :brand AND price > :price",
                *("--text", "brand=12", "--number", "price=9.5"),
            ],
            ["P3"],
        ),
    ],
)
def test_queries_print_rows_in_order(warehouse_root, capsys, command, expected):
    assert main([*command, "--root", warehouse_root]) == 0
    assert [row["asin"] for row in parse_printed_rows(capsys)] == expected


def test_failed_check_returns_nonzero_exit_code(warehouse_root, capsys):
    assert main(["check", "--strict", "--root", warehouse_root]) == 1
    assert "price_positive" in capsys.readouterr().err


def test_refresh_updates_dashboard(warehouse_root, tmp_path, capsys):
    ratings_path = write_lines(tmp_path / "ratings.csv", ["U7,P1,1,86400"])
    catalog_path = write_lines(tmp_path / "catalog.txt", example.CATALOG[:1])
    main(
        [
            "refresh",
            "--ratings",
            ratings_path,
            "--catalog",
            catalog_path,
            "--root",
            warehouse_root,
        ]
    )
    capsys.readouterr()
    main(["dashboard", "--last-day", "1970-01-02", "--root", warehouse_root])
    assert [
        (row["root_category"], row["poor_count"]) for row in parse_printed_rows(capsys)
    ] == [("Toys", "1")]


def test_list_prints_all_queries_and_run_writes_output(
    spark, odd_dir, tmp_path, capsys
):
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(entry_points())
    main(["run", "best_sales_rank", "--data", odd_dir, "--output", f"{tmp_path}/out"])
    expected = entry_points()["best_sales_rank"](spark, odd_dir)
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(expected)
