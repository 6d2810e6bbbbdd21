"""Test each corpus pipeline stage on synthetic documents with known duplicates and edge cases."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starshelf.sources.scratch import materialize
from tests.llm.corpus import DOCUMENT_FIELDS, SYLLABLES, generate_text
from tests.support import make_arrow_table, make_dataframe

PASSAGE = generate_text(Random(0), 60)
CONFLICTING_COLUMNS = [
    "score",
    "lang_pred",
    "row",
    "kept",
    "epoch",
    "domain",
    "fingerprint",
    "pos",
]


@pytest.fixture(scope="module")
def planted():
    rng = Random(1)
    texts = {
        doc_id: (generate_text(rng, 300, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    }
    texts |= {
        100: (None, "en"),
        101: ("12 34 !!", "en"),
        102: ("", None),
        110: texts[0],
        111: (texts[3][0].upper().replace(" ", "\n"), "en"),
        120: (f"{generate_text(rng, 100)}.{PASSAGE}.{generate_text(rng, 100)}", "en"),
        121: (f"{generate_text(rng, 100)},{PASSAGE}", "en"),
        122: (PASSAGE, "en"),
        130: (generate_text(rng, 100, "de"), None),
        131: (generate_text(rng, 12_000, "fr"), "fr"),
        None: (generate_text(rng, 100, "fr"), "fr"),
    }
    sources = ["src0", "src1", None]
    rows = [
        (doc_id, text, lang, rng.choice(sources), None)
        for doc_id, (text, lang) in texts.items()
    ]
    return [*rows, rows[5], rows[-1]]


@pytest.fixture(scope="module")
def outputs(spark, planted):
    docs_df = make_dataframe(spark, planted, DOCUMENT_FIELDS).selectExpr(
        "*", *(f"7 AS {c}" for c in CONFLICTING_COLUMNS)
    )
    rows_by_stage = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        rows_by_stage[stage_name] = docs_df.collect()
    return rows_by_stage


def ids(rows):
    return sorted((row[0] for row in rows), key=str)


def test_language_id_drops_only_texts_without_detectable_language(planted, outputs):
    accepted_rows = outputs["language_id"]
    assert ids(accepted_rows) == [
        doc_id for doc_id in ids(planted) if doc_id not in (100, 101, 102)
    ]
    assert {row.doc_id: row.lang for row in accepted_rows}[130] == "de"


def test_near_dedup_keeps_one_document_per_duplicate_group(outputs):
    expected = sorted({*ids(outputs["language_id"])} - {110, 111}, key=str)
    assert ids(outputs["simhash_near_dedup"]) == expected


def test_suffix_array_dedup_removes_only_shared_passage(outputs):
    input_texts = {
        row.doc_id: row.text
        for row in outputs["simhash_near_dedup"]
        if row.doc_id != 122
    }
    output_rows = outputs["suffix_array_dedup"]
    assert {row.doc_id: row.text for row in output_rows} == {
        doc_id: text.replace(PASSAGE, "") for doc_id, text in input_texts.items()
    }
    assert all(row.n_chars == len(row.text) for row in output_rows)


def test_source_mix_is_subset_of_input_and_fully_encoded(outputs):
    mixed_rows = outputs["source_mixing"]
    assert set() < set(mixed_rows) < set(outputs["suffix_array_dedup"])
    assert ids(outputs["bpe_encoding"]) == ids(set(mixed_rows))
    assert all(
        row.n_tokens == len(row.token_ids) > 0 for row in outputs["bpe_encoding"]
    )


def test_every_stage_preserves_input_columns(outputs):
    input_columns = [
        field.split()[0] for field in DOCUMENT_FIELDS.split(",")
    ] + CONFLICTING_COLUMNS
    for stage_name, rows in outputs.items():
        added_columns = (
            ["token_ids", "n_tokens"] if stage_name == "bpe_encoding" else []
        )
        assert list(rows[0].asDict()) == input_columns + added_columns
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {7}


def test_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENT_FIELDS), tmp_path / "documents.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
