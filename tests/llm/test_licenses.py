"""Test license matching on hand-checked texts, and family mentions against reference SQL."""

import pyarrow.parquet as pq
import pytest

from starshelf.llm.license_templates import NOTICE_TEMPLATES, Template
from starshelf.llm.licenses import license_word_idf, scan_licenses
from starshelf.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    run_reference_sql,
)
from tests.support import make_arrow_table, to_multiset

MIT_NOTICE = NOTICE_TEMPLATES[0].text


def test_fuzzy_notice_match_requires_key_phrases_and_word_order(spark):
    texts = [
        f"# {MIT_NOTICE.upper()}".replace(", ", ",\n# "),
        MIT_NOTICE.replace("any person", "anybody at all").replace("merge, ", ""),
        MIT_NOTICE.replace("without restriction", "with one restriction"),
        MIT_NOTICE.replace("free of charge", "free of charge" + " and so on" * 5),
        "Permission is hereby granted " + "x " * 22 + "without restriction",
    ]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [row.labels for row in rows] == [["mit"], ["mit"], [], [], []]
    assert rows[0].score == 1 > rows[1].score > 0.6
    assert rows[0].licenses[0][:3] == (0, rows[0].n_words - 1, "mit notice")


def test_labels_license_names_and_versions(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "It is licensed under the GNU General Public License, version 3.": [
            "gpl",
            "gpl-3.0",
        ],
        "GNU Lesser General Public License": ["gpl", "lgpl"],
        "Licensed under CC BY-NC 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc",
        ],
        "a public general license from MIT": [],
    }
    assert collect_by_doc_id(scan_licenses(documents(spark, cases)), "labels") == list(
        cases.values()
    )


def test_idf_decreases_with_document_frequency(spark):
    idf = license_word_idf(documents(spark, ["mit uns mit"] * 50 + ["mozilla"]))
    assert idf[b"mit"] < idf[b"license"] < idf[b"mozilla"] < idf[b"eclipse"]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            documents(spark, []), [Template("own", "own", "some words", ("other",))]
        )


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs_df = documents(spark, ["MIT License"] * 2).selectExpr(
        "text", "1 AS labels", "2 AS base"
    )
    assert to_multiset(scan_licenses(docs_df).select("labels", "base")) == {
        (("mit",), 2): 2
    }
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_query_finds_all_license_family_mentions(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "mit mit_LICENSE license mit\nlicense; apache-license",
        "mit\xa0license limit license mit licenses mit the license MİT license",
        "license general public",
        "general public license " * 20_000,
    ]
    edge_case_table = make_arrow_table(enumerate(texts), "doc_id bigint, text string")
    pq.write_table(edge_case_table, tmp_path / "documents.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        rows = license_findings(spark, data_dir).collect()
        expected = run_reference_sql("license_family_mentions", data_dir, "documents")
        assert to_multiset(row[:6] for row in rows) == to_multiset(expected)
        for row in rows:
            assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
