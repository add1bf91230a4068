"""Detect and redact PII using only built-in Spark expressions, without a shuffle.

Regex generators produce candidate spans, which may overlap. Base spans are validated by format
alone and always kept. Gradient-boosted trees score the remaining candidates on format and context
features, and a calibrated threshold per PII kind filters them.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from snapledger.functions.hints import evaluate_once
from snapledger.llm.boosting import (
    BoostedTrees,
    fit_trees,
    fit_platt_scaling,
    find_precision_threshold,
)
from snapledger.llm.lists import let, prefix_scan
from snapledger.llm.pii_candidates import (
    BASE_KINDS,
    KINDS,
    extract_candidates,
    features,
)
from snapledger.llm.pii_examples import generate_annotated_examples
from snapledger.llm.training import draw, sigmoid

# Every code point takes four bytes in UTF-32, so substrings can be sliced without a scan.
_FIXED_WIDTH_CHARSET = "UTF-32"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training and calibrating the PII detector.

    At most `max_candidates` are collected, of which `calibration_share` are held out for
    calibration. Each kind's threshold is the lowest probability, no less than `least_chance`, at
    which its holdout candidates reach `precision`.
    """

    max_candidates: int = 50_000
    calibration_share: float = 0.3
    trees: int = 50
    depth: int = 5
    rate: float = 0.3
    precision: float = 0.97
    least_chance: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree classifier with Platt scaling and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def spans(self, text: Column) -> Column:
        """Return an array of (kind, start, end, base, chance), sorted by start, then longest first."""

        def score_candidate(candidate: Column) -> Column:
            log_odds = (
                self.slope * self.trees.margin(features(candidate)) + self.intercept
            )
            return struct(
                candidate["start"].alias("start"),
                (-candidate["end"]).alias("minus_end"),
                (~candidate["base"]).alias("added"),
                when(candidate["base"], 0.0)
                .otherwise(1 / (1 + exp(log_odds)))
                .alias("doubt"),
                candidate["kind"].alias("kind"),
            )

        def is_accepted(span: Column) -> Column:
            threshold = lit(list(self.thresholds))[span["kind"]]
            return ~span["added"] | (1 - span["doubt"] >= threshold)

        def to_output_span(span: Column) -> Column:
            return struct(
                lit(list(KINDS))[span["kind"]].alias("kind"),
                span["start"].alias("start"),
                (-span["minus_end"]).alias("end"),
                (~span["added"]).alias("base"),
                (1 - span["doubt"]).alias("chance"),
            )

        sorted_spans = sort_array(
            F.filter(transform(extract_candidates(text), score_candidate), is_accepted)
        )
        return _drop_nested_spans(
            transform(sorted_spans, to_output_span), keep_base=True
        )


def fit_detector(
    annotated_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> PiiDetector:
    """Train a detector on `text` and `spans`, an array of (kind, start, end) labeling all its PII.

    A candidate is labeled positive if its intersection over union (IoU) with an annotated span of
    the same kind is at least 0.8. Without training candidates, the detector finds only base spans.
    """
    candidate = col("found")

    def matches_candidate(span: Column) -> Column:
        starts, ends = (
            array(span[field], candidate[field]) for field in ("start", "end")
        )
        intersection = array_min(ends) - array_max(starts)
        union = array_max(ends) - array_min(starts)
        return (span["kind"] == lit(list(KINDS))[candidate["kind"]]) & (
            intersection >= 0.8 * union
        )

    sample = (
        annotated_df.select(
            "text", "spans", explode(extract_candidates(col("text"))).alias("found")
        )
        .filter(~candidate["base"])
        .select(
            draw("text", "found", seed=settings.seed).alias("draw"),
            (draw("text", seed=settings.seed) < settings.calibration_share).alias(
                "held_back"
            ),
            exists("spans", matches_candidate).eqNullSafe(True).alias("label"),
            candidate["kind"].alias("kind"),
            features(candidate).alias("features"),
        )
        .orderBy("draw")
        .limit(settings.max_candidates)
        .collect()
    )
    if not sample:
        return PiiDetector(
            BoostedTrees((), settings.depth), 0.0, 0.0, (1.0,) * len(KINDS)
        )
    _, is_holdout, labels, kinds, feature_matrix = map(np.array, zip(*sample))
    tree_params = settings.trees, settings.depth, settings.rate
    trees = fit_trees(feature_matrix[~is_holdout], labels[~is_holdout], *tree_params)
    margins, labels, kinds = (
        trees.margins(feature_matrix[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = [
        find_precision_threshold(
            probs[kind_mask],
            labels[kind_mask],
            settings.precision,
            settings.least_chance,
        )
        for kind_mask in kinds == np.arange(len(KINDS))[:, None]
    ]
    return PiiDetector(trees, slope, intercept, tuple(thresholds))


@cache
def standard_detector(spark: SparkSession) -> PiiDetector:
    """Return the detector trained on synthetic examples, cached since it is corpus-independent."""
    return fit_detector(generate_annotated_examples(spark))


def detect_pii(
    docs: DataFrame, detector: PiiDetector, text_col: str = "text"
) -> DataFrame:
    """Add `spans`, an array of (kind, start, end, base, chance) for the detected PII.

    Offsets are in code points, end exclusive. Base spans are always kept, even if they overlap. A
    model-detected span is dropped if another span contains it; for identical offsets, the more
    probable span is kept.

    Texts are never truncated, and null or empty texts have no spans. Rows are scored independently,
    so ids are ignored and duplicate rows get identical results. An existing `spans` column is
    overwritten and all others are preserved. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("spans", evaluate_once(detector.spans(col(text_col))))


def redact(docs: DataFrame, detector: PiiDetector, text_col: str = "text") -> DataFrame:
    """Replace detected PII with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans collapse into the first span's placeholder. All rows and columns are
    preserved. Texts without spans, including null and empty ones, are unchanged.
    """
    text = col(text_col)

    def replace_spans(spans: Column, utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(
                concat(lit(_BYTE_ORDER_MARK), byte_slice), _FIXED_WIDTH_CHARSET
            )

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(spans, index - 1)["end"], lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(spans, -1)["end"], length(text))
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    def redact_text(spans: Column) -> Column:
        utf32_bytes = encode(make_valid_utf8(text), _FIXED_WIDTH_CHARSET)
        return when(
            size(spans) > 0, let(utf32_bytes, lambda b: replace_spans(spans, b))
        ).otherwise(text)

    outermost_spans = _drop_nested_spans(detector.spans(text), keep_base=False)
    return docs.withColumn(text_col, evaluate_once(let(outermost_spans, redact_text)))


def span_digest(spans: Column) -> list[Column]:
    """Return base span counts by kind, a SHA-256 of the serialized base spans, and all spans serialized.

    Spans are serialized as comma-separated `kind:start:end` entries, sorted by kind, then start.
    """

    def serialize_spans(span_array: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            kind_order = array_position(lit(list(KINDS)), span["kind"])
            entry = concat_ws(":", span["kind"], span["start"], span["end"])
            return struct(
                kind_order.alias("kind"),
                span["start"].alias("start"),
                entry.alias("name"),
            )

        return array_join(
            sort_array(transform(span_array, to_sortable_struct))["name"], ","
        )

    base_spans = F.filter(spans, lambda span: span["base"])
    kinds = base_spans["kind"]
    counts = {
        kind: size(kinds) - size(array_remove(kinds, kind)) for kind in BASE_KINDS
    }
    return [
        *(count.cast("bigint").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]


def _drop_nested_spans(sorted_spans: Column, keep_base: bool) -> Column:
    """Drop spans contained in an earlier span, except base spans if `keep_base` is set."""

    def filter_spans(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            extends_coverage = span["end"] > coalesce(get(max_ends, index - 1), lit(0))
            return extends_coverage | (span["base"] & keep_base)

        return F.filter(spans, should_keep)

    return let(
        sorted_spans,
        lambda s: let(
            prefix_scan(s["end"], greatest), lambda ends: filter_spans(s, ends)
        ),
    )
