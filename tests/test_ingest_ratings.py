import datetime as dt
import gzip

import pytest

from starshelf.errors import MalformedInputError
from starshelf.ingest import queries
from starshelf.ingest.ratings import parse_rating_lines
from starshelf.ingest.staging import (
    CATALOG_QUARANTINE,
    RATING_QUARANTINE,
    RATINGS_STAGING,
    stage_ratings,
)
from starshelf.sources.deliveries import fingerprint, read_lines, read_numbered_lines
from starshelf.sources.inputs import CATALOG_LINES, RATING_LINES
from tests.support import to_multiset, make_dataframe, select, settings, write_lines


def make_lines_df(spark, *lines):
    return make_dataframe(spark, [(line,) for line in lines], "raw_line string")


def parse(spark, lines, zone="UTC"):
    return parse_rating_lines(make_lines_df(spark, *lines), zone).collect()


def test_decimal_ratings_are_truncated_toward_zero(spark):
    cases = {
        "4.7": 4,
        "-1.9": -1,
        "+.5": 0,
        "1.": 1,
        "5.0e0": 5,
        "  10\t": 10,
        "9e18": 9 * 10**18,
        "4.99999999999999999": 4,
        "0.00049999999999999999999999999999999999999999e4": 4,
        "123456789e10": 123456789 * 10**10,
        "0e999": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "-9223372036854775809": None,
        "9223372036854775808": None,
        "-1e19": None,
        "1e999": None,
        **dict.fromkeys(
            ["", ".", "five", "NaN", "Infinity", "5f", "5d", "0x5p0", "4 5"]
        ),
    }
    parsed = parse(spark, [f"U,P,{text},0" for text in cases])
    assert [row.rating for row in parsed] == list(cases.values())
    assert all((row.reason == "bad_rating") == (row.rating is None) for row in parsed)


def test_timestamps_are_truncated_to_utc_day(spark):
    cases = {
        "1396310400": dt.datetime(2014, 4, 1),
        "1396310399.999": dt.datetime(2014, 3, 31),
        "1396310399.9999999": dt.datetime(2014, 3, 31),
        "-1e-400": dt.datetime(1969, 12, 31),
        "-86400.00000000000000": dt.datetime(1969, 12, 31),
        "-0.001": dt.datetime(1969, 12, 31),
        "-62135596800": dt.datetime(1, 1, 1),
        "253402300799": dt.datetime(9999, 12, 31),
        **dict.fromkeys(["-62135596801", "253402300800", "1396310400000", "n/a", ""]),
    }
    parsed = parse_rating_lines(
        make_lines_df(spark, *(f"U,P,5,{text}" for text in cases))
    ).toArrow()
    assert parsed["review_date"].to_pylist() == list(cases.values())
    assert parsed["reason"].to_pylist() == [
        None if day else "bad_time" for day in cases.values()
    ]


def test_review_date_uses_given_time_zone(spark):
    (row,) = parse(spark, ["U,P,5,1396310400"], zone="America/Los_Angeles")
    assert row.review_date == dt.datetime(2014, 3, 31)


def test_ids_are_preserved_and_extra_fields_are_ignored(spark):
    parsed = parse(spark, ['"U", 007 ,5,0,"a, b"', ",,5,0,", "U,P,5", ""])
    assert [(row.user_id, row.asin) for row in parsed[:2]] == [
        ('"U"', " 007 "),
        ("", ""),
    ]
    assert [row.reason for row in parsed] == [None, None, "short", "short"]


def test_each_line_of_matching_files_is_staged_or_quarantined(spark, tmp_path, root):
    write_lines(tmp_path / "ratings_a.csv", ["U,P,5,0", "U,P,5,0", "too short"])
    (tmp_path / "ratings_b.csv.gz").write_bytes(
        gzip.compress(b"V,P,1,0\r\nV,P,x,0\r\n")
    )
    write_lines(tmp_path / "other.csv", ["W,P,5,0"])

    staged_df = stage_ratings(read_lines(spark, f"{tmp_path}/ratings_*"), root)

    assert to_multiset(staged_df.select("user_id")) == {("U",): 2, ("V",): 1}
    assert {
        (row.source_file.rpartition("/")[2], row.reason, row.raw_line)
        for row in RATING_QUARANTINE.read(spark, root).collect()
    } == {
        ("ratings_a.csv", "short", "too short"),
        ("ratings_b.csv.gz", "bad_rating", "V,P,x,0"),
    }


def test_failed_strict_load_leaves_staging_unchanged(spark, root):
    stage_ratings(make_lines_df(spark, "U,P,5,0"), root, strict=True)
    with pytest.raises(MalformedInputError, match="1 malformed"):
        stage_ratings(make_lines_df(spark, "V,P,5,0", "V,P"), root, strict=True)
    assert [row.user_id for row in RATINGS_STAGING.read(spark, root).collect()] == ["U"]


def test_audit_quarantines_malformed_lines_with_file_and_line_number(
    spark, odd_dir, root
):
    queries.rating_line_audit(spark, odd_dir, root)
    malformed_sql = "FROM parsed_lines WHERE rating IS NULL OR review_date IS NULL"
    assert to_multiset(
        RATING_QUARANTINE.read(spark, root).drop("reason")
    ) == to_multiset(
        select(odd_dir, f"SELECT source_file, line_no, raw_line {malformed_sql}")
    )


@pytest.mark.usefixtures("large_input_plans")
def test_lines_are_numbered_in_file_order_across_input_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(300, 0, -1)]
    write_lines(tmp_path / "a.txt", lines[:100])
    write_lines(tmp_path / "b.txt", lines[100:])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        numbered_df = read_numbered_lines(spark, f"{tmp_path}/*.txt")
    assert to_multiset(numbered_df.select("line_no", "raw_line")) == to_multiset(
        enumerate(lines, start=1)
    )


def test_fingerprint_ignores_order_but_not_duplicates(spark):
    original, reordered, with_duplicates = (
        fingerprint(make_lines_df(spark, *lines)) for lines in ("ab", "ba", "abbb")
    )
    assert original == reordered != with_duplicates


@pytest.mark.parametrize(
    ("query", "archive", "quarantine"),
    [
        (queries.ingest_ratings, RATING_LINES, RATING_QUARANTINE),
        (queries.ingest_metadata, CATALOG_LINES, CATALOG_QUARANTINE),
    ],
)
def test_raw_ingest_returns_or_quarantines_every_line(
    spark, sample_dir, root, query, archive, quarantine
):
    ingested_count = query(spark, sample_dir, root).count()
    quarantined_count = quarantine.read(spark, root).count()
    assert (
        quarantined_count
        and ingested_count + quarantined_count
        == archive.read(spark, sample_dir).count()
    )
    with pytest.raises(MalformedInputError, match=f"{quarantined_count} malformed"):
        query(spark, sample_dir, root, strict=True)
