"""Test GRU gradients against finite differences, and language predictions on held-out texts."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from starshelf.llm.byte_gru import PADDING, ByteGru
from starshelf.llm.language_id import (
    WINDOW_BYTES,
    fit_language_model,
    identify_languages,
    is_accepted,
    language_spans,
)
from starshelf.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, make_dataframe, get_executed_plan


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [
        (generate_text(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(40)
    ]
    rows += [(None, "xx"), ("123", "yy"), ("unlabelled", None), *[rows[0]] * 500]
    training_df = make_dataframe(spark, rows, "text string, lang string")
    return fit_language_model(training_df, sample_per_language=30, steps=80)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(*(weights.astype(float) for weights in ByteGru.random(3, 4, rng)))
    windows = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    windows[4:, 0] = PADDING
    _, gradients = network.gradients(windows, labels)
    for name, weights, gradient in zip(network._fields, network, gradients):
        delta = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: weights + sign * delta}).gradients(
                windows, labels
            )[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_padding_does_not_change_predictions():
    rng = np.random.default_rng(2)
    network = ByteGru.random(3, 4, rng)
    windows = rng.integers(256, size=(9, 5))
    padded = np.pad(windows, [(0, 30), (0, 0)], constant_values=PADDING)
    assert network.probabilities(padded)[:9] == pytest.approx(
        network.probabilities(windows)
    )


def test_each_byte_is_labelled_once_at_every_length(model):
    text_bytes = generate_text(Random(5), 200, "de").encode()
    lengths = range(1, 3 * WINDOW_BYTES)
    assert [
        spans[-1][1] for spans in model.spans([text_bytes[:n] for n in lengths])
    ] == list(lengths)


def test_windowed_inference_matches_single_pass_on_multilingual_text(model):
    rng = Random(6)
    text_bytes = " ".join(
        generate_text(rng, 60, lang) for lang in [*SYLLABLES] * 3
    ).encode()
    single_pass_preds = model.network.probabilities(
        np.frombuffer(text_bytes, np.uint8)[:, None]
    ).argmax(axis=1)
    labels = [
        lang
        for start, end, lang in model.spans([text_bytes])[0]
        for _ in range(start, end)
    ]
    assert np.mean(np.array(model.languages)[single_pass_preds[:, 0]] == labels) > 0.95


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    en_prefix = generate_text(Random(2), 2_000, "en")
    fr_body = generate_text(Random(3), 200_000, "fr")
    docs_df = documents(spark, [f"{en_prefix} {fr_body}"])
    assert identify_languages(docs_df, model).first().lang_pred == "fr"
    spans = language_spans(docs_df, model).first().lang_spans
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    assert len(labels) == len(f"{en_prefix} {fr_body}".encode())
    assert labels[: len(en_prefix)].count("en") > 0.95 * len(en_prefix)


def test_rejects_text_mixing_three_languages(spark, model):
    texts = [generate_text(Random(4), 50, lang) for lang in SYLLABLES]
    predictions_df = identify_languages(
        documents(spark, [*texts, " ".join(texts), "42"]), model
    )
    assert collect_by_doc_id(
        predictions_df.filter(is_accepted(0.5)), "lang_pred"
    ) == list(SYLLABLES)
    assert collect_by_doc_id(
        predictions_df.filter(is_accepted(0.5, ["de"])), "lang_pred"
    ) == ["de"]


def test_edge_case_texts_get_known_language_or_undetermined(spark, model):
    docs_df = documents(spark, EDGE_CASE_TEXTS).selectExpr("*", "'old' AS score")
    predictions_df = identify_languages(docs_df, model)
    rows = predictions_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.33 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert "Exchange" not in get_executed_plan(predictions_df)
    assert collect_by_doc_id(language_spans(docs_df, model), "lang_spans")[:3] == [
        [],
        [],
        [],
    ]


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = make_dataframe(spark, [], "text string, lang string")
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert to_multiset(
        identify_languages(documents(spark, ["a"]), model)
    ) == to_multiset([(0, "a", "und", 0.0)])


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    rows = document_languages(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, crc32(b"%d" % doc_id) % 3 == 1) for doc_id in true_labels
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
