"""PII detection and redaction using strict patterns and a gradient-boosted tree classifier.

Candidate generators produce overlapping spans, which the classifier scores by format and context.
Spans are selected using per-kind thresholds calibrated on a holdout set. No shuffle is required.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)

from scorebox.llm.batches import map_texts, prepare_workers
from scorebox.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from scorebox.llm.documents import unwrap_with_text, wrap_rows
from scorebox.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    extract_features,
    find_strict_spans,
)

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_SCORING_BATCH_SIZE = 8192


@dataclass(frozen=True)
class PiiDetector:
    """A boosted tree model with Platt scaling parameters and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def find(self, texts: pa.Array) -> list[list[tuple[Span, bool]]]:
        """Return `(span, is_strict)` pairs for each text, sorted by start offset and kind."""
        lines = list(_iter_candidate_lines(texts))
        strict, accepted = ([[] for _ in range(len(texts))] for _ in range(2))
        for row, offset, line in lines:
            strict[row] += (
                _shift_span(span, offset) for span in find_strict_spans(line)
            )
        for batch in itertools.batched(_iter_candidates(lines), _SCORING_BATCH_SIZE):
            margins = self.trees.margins(
                np.array([features for _, _, features in batch])
            )
            probs = sigmoid(self.slope * margins + self.intercept)
            for (row, span, _), prob in zip(batch, probs):
                if prob >= self.thresholds[span.kind]:
                    accepted[row].append((prob, span))
        return [_select_spans(*spans) for spans in zip(strict, accepted)]


def train_detector(
    examples: DataFrame, max_candidates: int = 50_000, precision: float = 0.97
) -> PiiDetector:
    """Train a detector on rows of `text` with fully labelled `spans` (`kind`, `start`, `end`).

    Features for up to `max_candidates` candidates, sampled by hash, are collected to the driver.
    A quarter of the texts are held out to calibrate the scores and tune the thresholds. Each kind
    uses the lowest threshold, starting at 0.5, that achieves the target `precision`.
    """
    candidates_type = pa.list_(
        pa.struct([*_SPAN_FIELDS, ("features", pa.list_(pa.float64()))])
    )

    def generate_candidates(texts: pa.Array) -> list[pa.Array]:
        candidates_by_row = [[] for _ in range(len(texts))]
        for row, span, features in _iter_candidates(_iter_candidate_lines(texts)):
            candidates_by_row[row].append((*span, list(map(float, features))))
        return [pa.array(candidates_by_row, candidates_type)]

    schema = "proposed array<struct<kind string, start int, end int, features array<double>>>"
    hashed_examples = examples.select("text", "spans", xxhash64("text").alias("lot"))
    candidates = map_texts(
        hashed_examples, generate_candidates, schema, ["lot", "spans"]
    )
    candidates = candidates.select("lot", "spans", inline("proposed"))
    is_pii = expr(
        "exists(spans, s -> s.kind = kind AND s.start = start AND s.end = end) IS TRUE"
    )
    sample = candidates.orderBy("lot", *Span._fields).limit(max_candidates)
    sample = sample.select("lot", "kind", "features", is_pii.alias("label")).toArrow()

    kinds, labels = sample["kind"].to_numpy(), sample["label"].to_numpy()
    is_holdout = sample["lot"].to_numpy() % 4 == 0
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("The examples have too few candidates to train on")
    feature_matrix = np.stack(sample["features"].to_numpy())
    trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(feature_matrix[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _threshold_for_precision(
            probs[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def detect_pii(
    docs: DataFrame, detector: PiiDetector, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and the PII `spans` detected in its full `text`.

    Each span has a `kind`, code point offsets [`start`, `end`) and a `strict` flag. All strict
    matches are returned, even if they overlap. Overlapping candidates are resolved by highest
    probability, then longest span. Null or empty texts have no spans. Every input row produces a
    result, including duplicates and null IDs; empty input gives empty output. Other columns are
    ignored. Secrets have no length limit, and an accepted secret takes priority over its substrings.
    """
    spans_type = pa.list_(pa.struct([*_SPAN_FIELDS, ("strict", pa.bool_())]))

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        spans_by_row = [
            [(*span, is_strict) for span, is_strict in spans]
            for spans in detector.find(texts)
        ]
        return [pa.array(spans_by_row, spans_type)]

    schema = "spans array<struct<kind string, start int, end int, strict boolean>>"
    return map_texts(docs, detect_batch, schema, keep)


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each span that `detect_pii` would report with a placeholder such as `<EMAIL>`.

    Overlapping spans share the first span's placeholder. Rows without spans are unchanged.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        detections = zip(texts, detector.find(texts))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in detections
            ],
            "str",
        )

    prepare_workers(docs.sparkSession)
    text = col("doc.text")
    redacted_text = redact_batch(make_valid_utf8(coalesce(text, lit(""))))
    return unwrap_with_text(wrap_rows(docs), coalesce(redacted_text, text))


def _iter_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Iterate over (row index, offset in text, line) for lines that match the prefilter."""
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    rows = split_texts.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(lines).to_numpy() + 1
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    offsets = starts - starts[split_texts.offsets.to_numpy()[rows]]
    is_match = pc.match_substring_regex(lines, PREFILTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return zip(
        rows[is_match].tolist(),
        offsets[is_match].tolist(),
        lines.filter(is_match).to_pylist(),
    )


def _iter_candidates(
    lines: Iterable[tuple[int, int, str]],
) -> Iterator[tuple[int, Span, list[float]]]:
    for row, offset, line in lines:
        for span in find_candidate_spans(line):
            yield row, _shift_span(span, offset), extract_features(line, span)


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)


def _select_spans(
    strict: list[Span], accepted: list[tuple[float, Span]]
) -> list[tuple[Span, bool]]:
    """Return all strict spans plus the best non-overlapping candidates not contained in one."""
    strict = sorted(strict, key=lambda span: span.start)
    running_max_end = [0, *itertools.accumulate((span.end for span in strict), max)]
    selected: list[Span] = []
    accepted = _boost_enclosing_secrets(accepted)
    for _, span in sorted(
        accepted, key=lambda pair: (-pair[0], pair[1].start - pair[1].end, pair[1])
    ):
        covered_end = running_max_end[
            bisect.bisect_right(strict, span.start, key=lambda other: other.start)
        ]
        index = bisect.bisect_left(selected, span.end, key=lambda other: other.start)
        if covered_end < span.end and (
            index == 0 or selected[index - 1].end <= span.start
        ):
            selected.insert(index, span)
    spans = [(span, True) for span in strict] + [(span, False) for span in selected]
    return sorted(
        spans, key=lambda pair: (pair[0].start, KINDS.index(pair[0].kind), pair[0].end)
    )


def _boost_enclosing_secrets(
    accepted: list[tuple[float, Span]],
) -> list[tuple[float, Span]]:
    """Raise each enclosing secret's probability to the maximum of the secrets it contains.

    Otherwise a substring could be selected instead, leaving the rest of the secret unredacted.
    """
    probs = {span: prob for prob, span in accepted}
    enclosing = None
    secrets = (span for span in probs if span.kind == "secret")
    for span in sorted(secrets, key=lambda span: (span.start, -span.end)):
        if enclosing is None or span.end > enclosing.end:
            enclosing = span
        probs[enclosing] = max(probs[enclosing], probs[span])
    return [(prob, span) for span, prob in probs.items()]


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(0.5, 1, 0.01):
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return np.inf


def _mask_spans(text: str, spans: list[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for span, _ in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
