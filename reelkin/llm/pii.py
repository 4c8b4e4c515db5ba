"""Detect and redact personally identifiable information (PII).

Email addresses, IPv4 addresses, card numbers and international phone numbers in standard formats are base spans, which
are always reported. High-recall generators also produce overlapping candidates: obfuscated addresses, national phone
numbers, account and ID numbers, and secrets. Boosted trees score each candidate on its format and context, and a
calibrated threshold per kind determines which are selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from reelkin.llm.arrays import byte_lengths, cuts
from reelkin.llm.boosting import BoostedTrees, fit_trees
from reelkin.llm.documents import bounded_sample, text_or_empty, texts
from reelkin.llm.pii_candidates import KINDS, Span, features, find_spans
from reelkin.llm.pii_examples import NUM_EXAMPLES

TARGET_PRECISION = 0.95

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, probability: double>>"
_SLICE_BYTES = 4 << 20
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SpanClassifier:
    """A PII candidate classifier with calibrated ``trees`` and a minimum probability threshold per kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def detect(
        self, batch: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[Span, float | None]]]]:
        """Yield the row index, text and sorted ``(span, probability)`` pairs for each text that has spans.

        Base spans have no probability. Overlapping candidates are resolved by highest probability, then longest span.
        """
        for start, end in cuts(byte_lengths(batch), _SLICE_BYTES):
            for row, text, base_spans, candidates in find_spans(
                batch[start:end].fill_null("")
            ):
                selected = [(span, None) for span in base_spans]
                covered = np.zeros(len(text), bool)
                scored = zip(
                    candidates, self._probabilities(text, candidates), strict=True
                )
                for span, prob in sorted(
                    scored, key=lambda pair: (-pair[1], pair[0].start - pair[0].end)
                ):
                    if (
                        prob >= self.thresholds[span.kind]
                        and not covered[span.start : span.end].any()
                    ):
                        covered[span.start : span.end] = True
                        selected.append((span, prob))
                yield start + row, text, sorted(
                    selected,
                    key=lambda pair: (pair[0].start, KINDS.index(pair[0].kind)),
                )

    def _probabilities(self, text: str, candidates: list[Span]) -> Iterator[float]:
        for start in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            feature_matrix = np.array(
                [
                    features(text, span)
                    for span in candidates[start : start + _CANDIDATE_BATCH_SIZE]
                ]
            )
            yield from self.trees.probabilities(feature_matrix).tolist()


def fit_classifier(
    labelled: DataFrame,
    max_rows: int = NUM_EXAMPLES,
    precision: float = TARGET_PRECISION,
) -> SpanClassifier:
    """Fit on up to ``max_rows`` rows of ``text`` and ground-truth ``spans`` (``start``, ``end``, ``kind`` structs).

    A candidate is positive if it covers a ground-truth span of the same kind. A quarter of the rows is held out to
    calibrate the probabilities and to select, per kind, the lowest threshold from 0.5 up that reaches ``precision``.
    """
    sample = bounded_sample(
        labelled.select(text_or_empty(), "spans"), ["text"], max_rows
    ).toArrow()
    gold_spans = sample["spans"].to_pylist()
    examples = []
    for row, text, _, candidates in find_spans(sample["text"].combine_chunks()):
        for span in candidates:
            same_kind = (
                gold for gold in gold_spans[row] or () if gold["kind"] == span.kind
            )
            is_positive = any(
                span.start <= gold["start"] and gold["end"] <= span.end
                for gold in same_kind
            )
            examples.append(
                (features(text, span), is_positive, span.kind, row % 4 == 0)
            )
    if len({(is_positive, held_out) for _, is_positive, _, held_out in examples}) < 4:
        raise ValueError(
            "the labelled rows hold too few right and wrong candidates to fit and calibrate on"
        )
    feature_matrix, labels, kinds, held_out = map(np.array, zip(*examples, strict=True))
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out]).calibrated(
        feature_matrix[held_out], labels[held_out]
    )
    probs = trees.probabilities(feature_matrix)
    masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    return SpanClassifier(
        trees,
        {
            kind: _select_threshold(probs[masks[kind]], labels[masks[kind]], precision)
            for kind in KINDS
        },
    )


def detect_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` in its full text: ``start``, ``end``, ``kind``, ``probability``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then kind; base spans have a null
    probability. Null or empty text has no spans. Rows are processed independently, so IDs may be null or duplicated,
    and empty input gives an empty result. No shuffle is required.
    """

    @arrow_udf(_SPANS_SCHEMA)
    def detect_spans(batch: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(batch))]
        for row, _, spans in classifier.detect(batch):
            spans_by_row[row] = [(*span, prob) for span, prob in spans]
        fields = {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "probability": pa.float64(),
        }
        return pa.array(spans_by_row, pa.list_(pa.struct(fields)))

    return texts(docs).select("doc_id", detect_spans("text").alias("spans"))


def redact_text(text: Column, classifier: SpanClassifier) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, merging overlapping spans. Nulls are preserved."""

    @arrow_udf("string")
    def replace_spans(batch: pa.Array) -> pa.Array:
        take_indices = np.arange(len(batch))
        redacted_texts = []
        for row, original, spans in classifier.detect(batch):
            parts, cursor = [], 0
            for span, _ in spans:
                if span.start >= cursor:
                    parts += [original[cursor : span.start], f"<{span.kind.upper()}>"]
                cursor = max(cursor, span.end)
            take_indices[row] = len(batch) + len(redacted_texts)
            redacted_texts.append("".join(parts) + original[cursor:])
        return pa.concat_arrays([batch, pa.array(redacted_texts, batch.type)]).take(
            take_indices
        )

    return replace_spans(text)


def redact_documents(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Apply :func:`redact_text` to ``text`` and recompute ``n_chars`` if present, keeping all rows and columns."""
    redacted_docs = docs.withColumn(
        "text", redact_text(col("text").cast("string"), classifier)
    )
    if "n_chars" not in docs.columns:
        return redacted_docs
    return redacted_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in np.linspace(0.5, 0.99, 50):
        if labels[probs >= threshold].sum() >= precision * (probs >= threshold).sum():
            break
    return float(threshold)
