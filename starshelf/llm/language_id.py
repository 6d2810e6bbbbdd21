"""Language identification using a byte-level bidirectional GRU.

Each text is processed in full, in overlapping windows. The network predicts per-byte language
probabilities from the context on both sides, and these are averaged over the document. Window
margins only warm up the hidden state: each byte is labelled once, by the window whose interior
contains it. Prediction uses only the text and requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.batches import apply_batch_udf
from starshelf.llm.byte_gru import PADDING, ByteGru, train
from starshelf.llm.frames import stratified_sample, utf8, with_struct_fields

UNDETERMINED = "und"
WINDOW_BYTES = 128
MARGIN_BYTES = 8
SAMPLE_PER_LANGUAGE = 1_000
EXCERPT_BYTES = 1_024

_WINDOWS_PER_STEP = 1_024
_TRAINING_BATCH = 128
_TRAINING_BYTES = 64


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: its labels and a network with a few thousand weights."""

    languages: Sequence[str]
    network: ByteGru

    def predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return each text's most probable language and its mean probability over all bytes."""
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, label_mask, probabilities in self._read(texts):
            np.add.at(
                prob_sums,
                text_indices,
                (probabilities * label_mask[:, None]).sum(axis=0).T,
            )
        return [
            (
                (self.languages[row.argmax()], round(row.max() / row.sum(), 4))
                if row.any()
                else (UNDETERMINED, 0.0)
            )
            for row in prob_sums
        ]

    def spans(self, texts: list[bytes]) -> list[list[tuple[int, int, str]]]:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        batch_labels = [
            probs.argmax(axis=1).T[mask.T] for _, mask, probs in self._read(texts)
        ]
        labels = np.concatenate([np.empty(0, int), *batch_labels])
        result = []
        for text_labels in np.split(
            labels, np.cumsum([len(text) for text in texts])[:-1]
        ):
            starts = np.flatnonzero(np.diff(text_labels, prepend=-1)).tolist()
            span_languages = (self.languages[text_labels[start]] for start in starts)
            result.append(
                list(zip(starts, [*starts[1:], len(text_labels)], span_languages))
            )
        return result

    def _read(
        self, texts: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, a mask of the bytes to label, and probabilities per window batch."""
        if not self.languages:
            return
        windows = _iter_windows(texts)
        positions = np.arange(WINDOW_BYTES)[:, None]
        while batch := list(islice(windows, _WINDOWS_PER_STEP)):
            text_indices, chunks, starts, ends = zip(*batch)
            label_mask = (np.array(starts) <= positions) & (positions < np.array(ends))
            symbols = _pad_sequences(chunks, WINDOW_BYTES)
            yield np.array(text_indices), label_mask, self.network.probabilities(
                symbols
            )


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    hidden_size: int = 12,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train on up to ``sample_per_language`` texts per language, using one excerpt from each.

    An excerpt is ``EXCERPT_BYTES`` long and starts at an offset derived from the text's hash. Rows
    with no label or no letters are ignored, and duplicates count once. Empty input produces a model
    with no languages. Increase ``hidden_size`` and ``steps`` for many or closely related languages.
    """
    text_bytes = utf8(text_col)
    n_offsets = F.greatest(F.length(text_bytes) - EXCERPT_BYTES + 1, F.lit(1))
    start = F.pmod(F.hash(text_bytes), n_offsets) + 1
    excerpts = labelled_df.filter(
        F.col(lang_col).isNotNull() & _has_letter(text_col)
    ).select(
        F.col(lang_col).cast("string").alias("lang"),
        F.substring(text_bytes, start, EXCERPT_BYTES).alias("excerpt"),
    )
    excerpts_by_language = defaultdict(list)
    for row in stratified_sample(excerpts, "lang", sample_per_language, seed):
        excerpts_by_language[row.lang].append(bytes(row.excerpt))
    languages = sorted(excerpts_by_language)
    rng = np.random.default_rng(seed)

    def crop_excerpt(
        label: int, index_fraction: float, offset_fraction: float
    ) -> bytes:
        candidates = excerpts_by_language[languages[label]]
        excerpt = candidates[int(index_fraction * len(candidates))]
        return excerpt[int(offset_fraction * len(excerpt)) :][:_TRAINING_BYTES]

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH)
        crops = list(map(crop_excerpt, labels, *rng.random((2, len(labels)))))
        return _pad_sequences(crops, _TRAINING_BYTES), labels

    network = ByteGru.random(len(languages), hidden_size, rng)
    return LanguageModel(
        languages, train(network, next_batch, steps if languages else 0)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its mean probability ``score``, breaking ties by language order.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. All rows, including duplicates, and other columns are preserved.
    Existing columns with the output names are replaced.
    """
    schema = "struct<lang_pred: string, score: double>"
    return with_struct_fields(
        docs, apply_batch_udf(lambda: model.predict, schema, _to_input_bytes(text_col))
    )


def language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_spans``: per-byte language labels merged into ``[start, end)`` spans.

    Texts that :func:`identify_languages` labels ``und`` have no spans.
    """
    schema = "array<struct<start: bigint, end: bigint, lang: string>>"
    spans = apply_batch_udf(lambda: model.spans, schema, _to_input_bytes(text_col))
    return with_struct_fields(docs, F.struct(spans.alias("lang_spans")))


def is_accepted(min_score: float, languages: Sequence[str] | None = None) -> Column:
    """Return whether a language was detected, meets ``min_score`` and is in ``languages`` if set."""
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return (
        is_confident
        if languages is None
        else is_confident & F.col("lang_pred").isin(*languages)
    )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _to_input_bytes(text_col: str) -> Column:
    return utf8(F.when(_has_letter(text_col), F.col(text_col)))


def _iter_windows(texts: list[bytes]) -> Iterator[tuple[int, bytes, int, int]]:
    """Yield each window's text index, its bytes, and the ``[start, end)`` range it labels."""
    inner_end = WINDOW_BYTES - MARGIN_BYTES
    for text_index, text in enumerate(texts):
        starts = range(
            0, max(len(text) - 2 * MARGIN_BYTES, 1), inner_end - MARGIN_BYTES
        )
        for start in starts if text else ():
            chunk = text[start : start + WINDOW_BYTES]
            end = len(chunk) if start == starts[-1] else inner_end
            yield text_index, chunk, min(start, MARGIN_BYTES), end


def _pad_sequences(sequences: Sequence[bytes], width: int) -> np.ndarray:
    """Right-pad byte sequences with ``PADDING`` into an array indexed by (position, sequence)."""
    byte_mask = (
        np.arange(width) < np.array([len(sequence) for sequence in sequences])[:, None]
    )
    symbols = np.full(byte_mask.shape, PADDING, np.int16)
    symbols[byte_mask] = np.frombuffer(b"".join(sequences), np.uint8)
    return np.ascontiguousarray(symbols.T)
