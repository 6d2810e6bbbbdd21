import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starshelf.errors import MalformedInputError
from starshelf.ingest import audit, queries
from starshelf.ingest.catalog import COLUMNS, parse_catalog_lines
from starshelf.ingest.staging import CATALOG_QUARANTINE, stage_catalog
from starshelf.sources.inputs import CATALOG_LINES
from tests.catalog_model import (
    REQUIRED_KEYS,
    accepted_rows,
    record_to_row,
    get_rejection_reason,
    record_of,
)
from tests.support import to_multiset, make_dataframe, select

COMPLETE_LINE = (
    "{'asin': 'P', 'title': 'T', 'price': 3, 'brand': 'B',"
    " 'related': {}, 'salesRank': {}, 'categories': []}"
)


def make_lines_df(spark, lines):
    return make_dataframe(spark, enumerate(lines), CATALOG_LINES.schema)


def parse(spark, lines):
    return parse_catalog_lines(make_lines_df(spark, lines)).orderBy("line_no").collect()


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def delivered_lines(data_dir):
    return dict(select(data_dir, "FROM catalog_lines"))


@pytest.fixture(scope="module")
def records(delivered_lines):
    records = {line_no: record_of(line) for line_no, line in delivered_lines.items()}
    return {
        line_no: record for line_no, record in records.items() if record is not None
    }


def test_parses_python_literal_and_json_syntax(spark):
    expected_titles = {
        r"{'title': 'Caf\xe9'}": "Café",
        r"""{'title': '\"a\'\t\u20ac\x00\x27'}""": "\"a'\t€\0'",
        r"{u'title': u'\U0001f381', }": "\U0001f381",
        r'{"title": "🎁 a\/b", "x": null}': "\U0001f381 a/b",
        r"{'title': 'it\'s \\x41', 'x': True}": "it's \\x41",
        """{'title': "None Better, {'new': 1}"}""": "None Better, {'new': 1}",
        "{'title': 'first', 'title': 'last'}": "last",
        "{'title': 'kept', 'x': {'a': 1, 'a': 2}, 5: 6}": "kept",
        "  {'title': 'padded'} ": "padded",
    }
    assert [row.title for row in parse(spark, expected_titles)] == list(
        expected_titles.values()
    )


def test_line_without_exactly_one_record_is_malformed(spark):
    # Synthetic, deliberately malformed lines.
    lines = [
        "",
        COMPLETE_LINE[:-9],
        COMPLETE_LINE + COMPLETE_LINE,
        f"{COMPLETE_LINE}, {COMPLETE_LINE}",
        COMPLETE_LINE + r", {'end': '\x74rue'}] rest",
        r"{'short escape': '\x4'}",
        f"[{COMPLETE_LINE}]",
        "{'mixed': null}",
        '{"price": NaN}',
        "{'a', 'set'}",
        "{[]: 1}",
        "{'deep': " + "[" * 5_000,
        '{"deep": ' + "[" * 1_500 + "]" * 1_500 + "}",
    ]
    assert {row.reason for row in parse(spark, lines)} == {"malformed"}


def test_parser_does_not_execute_input(spark, tmp_path):
    marker_file = tmp_path / "witness"
    # Synthetic code injection attempt.
    (row,) = parse(spark, [f"{{'asin': open({str(marker_file)!r}, 'w')}}"])
    assert row.reason == "malformed"
    assert not marker_file.exists()


def test_record_requires_all_keys_and_non_blank_brand(spark):
    expected_reasons = {
        ("3", "None"): None,
        ("'B'", "'12'"): None,
        ("'B'", r"'​'"): None,
        ("'price'", "'PRICE'"): "missing_keys",
        ("'B'", "12"): "brand_not_text",
        ("'B'", "None"): "brand_not_text",
        ("'B'", "b'B'"): "brand_not_text",
        ("'B'", "''"): "brand_blank",
        ("'B'", r"' \t\x1c\x85\xa0　'"): "brand_blank",
    }
    parsed = parse(
        spark, [COMPLETE_LINE.replace(*replacement) for replacement in expected_reasons]
    )
    assert [row.reason for row in parsed] == list(expected_reasons.values())


TEXTS = st.text(st.characters(codec="utf-8"), max_size=5) | st.sampled_from(
    ["a", "b c", "12"]
)
SCALARS = TEXTS | st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(TEXTS, inner),
    max_leaves=5,
)
RECORDS = st.dictionaries(st.sampled_from(sorted(REQUIRED_KEYS)), VALUES)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(RECORDS, min_size=20, max_size=30))
def test_serialized_records_round_trip(spark, records):
    serializers = (repr, ascii, json.dumps)
    parsed = parse(
        spark, [serialize(record) for record in records for serialize in serializers]
    )
    assert [tuple(row[name] for name in COLUMNS) for row in parsed] == [
        record_to_row(record) for record in records for _ in serializers
    ]


def test_strict_load_fails_on_malformed_but_not_incomplete_records(spark, root):
    assert (
        stage_catalog(
            make_lines_df(spark, [COMPLETE_LINE, "{}"]), root, strict=True
        ).count()
        == 1
    )
    with pytest.raises(MalformedInputError):
        stage_catalog(make_lines_df(spark, [COMPLETE_LINE, "{"]), root, strict=True)


def test_key_profile_reports_source_value_types(spark):
    lines = [
        "{'a': 12, 'b': 12.0, 'c': ''}",
        f"{{'a': {10**50}, 'b': 1e3, 'c': '12'}}",
        "{'a': 1, 'a': (), 'b': None, 'c': [], 'd': {1: 2}, 'e': False, 3: 4}",
        "{}",
        "not a record",
    ]
    assert to_multiset(
        audit.catalog_key_profile(make_lines_df(spark, lines))
    ) == to_multiset(
        [
            ("a", "integer", 2, 0, 0.5),
            ("a", "other", 1, 0, 0.25),
            ("b", "float", 2, 0, 0.5),
            ("b", "null", 1, 0, 0.25),
            ("c", "string", 2, 1, 0.5),
            ("c", "list", 1, 1, 0.25),
            ("d", "dict", 1, 0, 0.25),
            ("e", "boolean", 1, 0, 0.25),
        ]
    )


def test_each_line_is_staged_or_quarantined(spark, data_dir, delivered_lines, root):
    staged_df = queries.stage_catalog(spark, data_dir, root)
    assert to_multiset(staged_df) == to_multiset(
        accepted_rows(delivered_lines.values())
    )
    assert staged_df.count() + CATALOG_QUARANTINE.read(spark, root).count() == len(
        delivered_lines
    )


def test_rejected_lines_are_stored_with_reasons(spark, data_dir, delivered_lines, root):
    expected = []
    for line_no, line in delivered_lines.items():
        record = record_of(line)
        missing_keys = None if record is None else sorted(REQUIRED_KEYS - set(record))
        if get_rejection_reason(record):
            expected.append(
                (
                    line_no,
                    get_rejection_reason(record),
                    record_to_row(record or {})[0],
                    missing_keys,
                    line,
                )
            )
    assert to_multiset(queries.catalog_rejects(spark, data_dir, root)) == to_multiset(
        r[:-1] for r in expected
    )
    assert to_multiset(audit.CATALOG_REJECTS.read(spark, root)) == to_multiset(expected)


def test_key_profile_counts_every_key(spark, data_dir, records):
    type_names = {
        "NoneType": "null",
        "bool": "boolean",
        "int": "integer",
        "str": "string",
    }
    key_counts, empty_counts = Counter(), Counter()
    for record in records.values():
        for key, value in record.items():
            type_name = type_names.get(type(value).__name__, type(value).__name__)
            key_counts[key, type_name] += 1
            empty_counts[key, type_name] += value in ("", [], {})
    assert to_multiset(queries.catalog_key_profile(spark, data_dir)) == to_multiset(
        (*entry, count, empty_counts[entry], count / len(records))
        for entry, count in key_counts.items()
    )


def test_each_cleaning_step_in_isolation(spark, data_dir, records):
    typed_rows = {line_no: record_to_row(record) for line_no, record in records.items()}
    assert to_multiset(queries.ingest_metadata(spark, data_dir)) == to_multiset(
        (sorted(records[line_no]), *row) for line_no, row in typed_rows.items()
    )
    assert to_multiset(queries.require_catalog_keys(spark, data_dir)) == to_multiset(
        (line_no, row[0])
        for line_no, row in typed_rows.items()
        if REQUIRED_KEYS <= set(records[line_no])
    )
    assert to_multiset(queries.require_brand(spark, data_dir)) == to_multiset(
        (line_no, row[0], row[3])
        for line_no, row in typed_rows.items()
        if (row[3] or "").split()
    )
    assert to_multiset(queries.project_catalog(spark, data_dir)) == to_multiset(
        (line_no, *row) for line_no, row in typed_rows.items()
    )


def test_stage_parquet_reports_read_back_counts_for_both_tables(
    spark, data_dir, delivered_lines
):
    ratings = select(data_dir, "FROM delivered_ratings")
    assert to_multiset(queries.stage_parquet(spark, data_dir)) == to_multiset(
        [
            ("product_review_record_staging", len(ratings), True),
            ("metadata_staging", len(accepted_rows(delivered_lines.values())), True),
        ]
    )
