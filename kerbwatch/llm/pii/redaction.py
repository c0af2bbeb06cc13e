"""Train a PII redactor on annotated texts and apply it to a corpus."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, xxhash64

from kerbwatch.llm.columns import let, text_or_empty, with_struct_fields
from kerbwatch.llm.pii.boosting import BoostedTrees
from kerbwatch.llm.pii.candidates import (
    PREFILTER_PATTERN,
    extract_features,
    generate_candidates,
)
from kerbwatch.llm.pii.patterns import KINDS, Span, find_base_spans
from kerbwatch.llm.training import Calibration, collect_examples
from kerbwatch.llm.words import to_struct_array, make_text_udf

_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>,"
    " redacted string"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "base": pa.bool_(),
        "probability": pa.float64(),
    }
)
_CANDIDATE_BATCH_SIZE = 10_000
_CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class RedactorSettings:
    """Training settings. Fitting and calibration use at most ``max_candidates`` candidates in all.

    The threshold for each kind is the lowest probability, no less than ``min_probability``, at
    which precision on the calibration set reaches ``min_precision``.
    """

    max_candidates: int = 100_000
    trees: int = 60
    depth: int = 5
    learning_rate: float = 0.3
    min_probability: float = 0.5
    min_precision: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class Redactor:
    """A trained PII model with a probability threshold for each kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the PII ``spans`` detected in the full ``text``, and the ``redacted`` text.

        Spans use code point offsets and are sorted by start, then kind. Strict pattern matches are
        flagged as ``base`` and always kept. Candidates are added in descending order of
        probability, with ties going to the longest and then the leftmost. A candidate is skipped if
        it overlaps an added span, or a base span that it does not contain. In the redacted text,
        each group of overlapping spans is replaced with a tag such as ``[EMAIL]``.

        Null and empty texts have no spans and are left unchanged. Rows are processed independently,
        without a shuffle, and empty input produces an empty result.
        """
        findings = make_text_udf(self._findings, _FINDINGS_SCHEMA)("text")
        result = let(
            findings, lambda x: x.withField("redacted", coalesce(x.redacted, "text"))
        )
        return with_struct_fields(docs, result)

    def _findings(self, batch: pa.Array) -> pa.StructArray:
        """Redact a batch. ``redacted`` is null for unchanged texts to avoid serializing them."""
        matched_rows = pc.indices_nonzero(
            pc.match_substring_regex(batch, PREFILTER_PATTERN)
        )
        texts = dict(
            zip(matched_rows.to_pylist(), batch.take(matched_rows).to_pylist())
        )
        accepted = self._accepted(texts)
        spans = [[] for _ in range(len(batch))]
        redacted = [None] * len(batch)
        for row, text in texts.items():
            base_spans = dict.fromkeys(find_base_spans(text), 1.0)
            selected = base_spans | _resolve_overlaps(
                accepted[row], base_spans, len(text)
            )
            if selected:
                sorted_spans = sorted(selected, key=Span.reading_order)
                spans[row] = [
                    (*span, span in base_spans, selected[span]) for span in sorted_spans
                ]
                redacted[row] = _redact_spans(text, sorted_spans)
        return to_struct_array(
            spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
            redacted=pa.array(redacted, pa.string()),
        )

    def _accepted(self, texts: dict[int, str]) -> dict[int, dict[Span, float]]:
        """Return each text's candidates that meet their threshold, with their probabilities."""
        accepted = defaultdict(dict)
        candidates = (
            (row, span)
            for row, text in texts.items()
            for span in generate_candidates(text)
        )
        for chunk in batched(candidates, _CANDIDATE_BATCH_SIZE):
            features = np.array(
                [extract_features(texts[row], span) for row, span in chunk], np.float32
            )
            probabilities = self.calibration(self.trees.margins(features)[:, None])
            for (row, span), probability in zip(chunk, probabilities.tolist()):
                if probability >= self.thresholds[span.kind]:
                    accepted[row][span] = probability
        return accepted


def train_redactor(
    annotated_df: DataFrame, settings: RedactorSettings = RedactorSettings()
) -> Redactor:
    """Train a redactor on ``text`` and its ``spans`` (structs of ``kind``, ``start`` and ``end``).

    A candidate is labelled positive if it exactly matches an annotated span. Null texts and spans
    are treated as empty. A quarter of the texts is held out for calibration. For a kind with no
    positive candidate in that set, only base spans are detected.
    """
    texts = annotated_df.select(
        text_or_empty("text").alias("text"),
        "spans",
        xxhash64(lit(settings.seed), "text").alias("origin"),
    )
    schema = (
        "origin long, number long, kind string, label boolean, features array<float>"
    )
    candidates_df = texts.dropDuplicates(["origin"]).mapInArrow(
        _label_candidates, schema
    )
    keyed_df = candidates_df.withColumn("draw", xxhash64("origin", "number"))
    table = collect_examples(
        keyed_df, settings.max_candidates, lit(1), settings.max_candidates
    )

    flat_features = pc.list_flatten(table["features"]).to_numpy()
    features = flat_features.reshape(
        len(table), len(flat_features) // max(len(table), 1)
    )
    labels, kinds = table["label"].to_numpy(), table["kind"].to_numpy()
    held_out = table["origin"].to_numpy() % _CALIBRATION_MODULUS == 0
    trees = BoostedTrees.fit(
        features[~held_out],
        labels[~held_out],
        settings.trees,
        settings.depth,
        settings.learning_rate,
    )
    margins, labels, kinds = (
        trees.margins(features[held_out])[:, None],
        labels[held_out],
        kinds[held_out],
    )
    calibration = Calibration.fit(margins, labels)
    thresholds = {
        kind: _select_threshold(
            calibration(margins[kinds == kind]), labels[kinds == kind], settings
        )
        for kind in KINDS
    }
    return Redactor(trees, calibration, thresholds)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_examples(
        text: str, spans: list[dict] | None, origin: int
    ) -> Iterator[dict]:
        gold = {
            (span["kind"], span["start"], span["end"]) for span in spans or () if span
        }
        for index, span in enumerate(generate_candidates(text)):
            record = {
                "origin": origin,
                "number": index,
                "kind": span.kind,
                "label": span in gold,
            }
            yield record | {
                "features": np.array(extract_features(text, span), np.float32)
            }

    examples = (
        x
        for batch in batches
        for row in batch.to_pylist()
        for x in build_examples(**row)
    )
    for chunk in batched(examples, _CANDIDATE_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(chunk)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, settings: RedactorSettings
) -> float:
    num_eligible = np.count_nonzero(probabilities >= settings.min_probability)
    order = np.lexsort((labels, -probabilities))[:num_eligible]
    meets_precision = np.cumsum(labels[order]) >= settings.min_precision * np.arange(
        1, num_eligible + 1
    )
    if not meets_precision.any():
        return np.inf
    return (
        settings.min_probability
        if meets_precision[-1]
        else float(probabilities[order][meets_precision][-1])
    )


def _resolve_overlaps(
    candidates: dict[Span, float], base_spans: Iterable[Span], text_length: int
) -> dict[Span, float]:
    def priority_key(span: Span) -> tuple:
        return -candidates[span], span.start - span.end, span.reading_order()

    base_intervals = {(span.start, span.end) for span in base_spans}
    inside_base = np.zeros(text_length + 1, bool)
    occupied = np.zeros(text_length, bool)
    for start, end in base_intervals:
        inside_base[start + 1 : end] = True
    selected = {}
    for span in sorted(candidates, key=priority_key):
        _, start, end = span
        has_base_conflict = (
            inside_base[start] or inside_base[end] or (start, end) in base_intervals
        )
        if not has_base_conflict and not occupied[start:end].any():
            occupied[start:end] = True
            selected[span] = candidates[span]
    return selected


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
