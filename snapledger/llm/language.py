"""Identify languages with a recurrent network that labels every byte of a text.

Texts are split into consecutive windows and never truncated. The network runs bidirectionally over
each window, and per-byte probabilities are mean-pooled into document probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from snapledger.llm.arrays import to_list_array, sizes_to_offsets, parent_indices
from snapledger.llm.recurrent import PADDING_TOKEN, Network, train
from snapledger.llm.tasks import make_text_udf
from snapledger.llm.training import draw
from snapledger.llm.words import to_utf8_bytes
from snapledger.operators.joins import skew_aware_join
from snapledger.workspace import write_intermediate

UNDETERMINED = "und"

_WINDOWS_PER_CHUNK = 2400


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. At most `max_windows` windows of `window` bytes are sampled across languages."""

    max_windows: int = 40_000
    window: int = 48
    hidden: int = 8
    steps: int = 400
    batch: int = 96
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A network, the language of each class label, and the inference window size in bytes."""

    languages: tuple[str, ...]
    network: Network
    window: int = 128

    def pooled(self, texts: pa.Array) -> pa.Array:
        """Return each text's language probabilities, averaged over its bytes."""
        windows, text_idx, lengths = split_into_windows(
            to_utf8_bytes(texts), self.window
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for chunk, probabilities in self._in_steps(windows):
            non_padding = windows[:, None, chunk] != PADDING_TOKEN
            np.add.at(
                sums, text_idx[chunk], (probabilities * non_padding).sum(axis=0).T
            )
        means = np.minimum(sums / np.maximum(lengths, 1)[:, None], 1)
        return to_list_array(
            np.arange(len(texts) + 1) * len(self.languages), means.ravel()
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        windows, _, lengths = split_into_windows(to_utf8_bytes(texts), self.window)
        predictions = np.empty_like(windows)
        for chunk, probabilities in self._in_steps(windows):
            predictions[:, chunk] = probabilities.argmax(axis=1)
        labels = predictions.T[windows.T != PADDING_TOKEN]
        offsets = sizes_to_offsets(lengths)
        boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        starts, ends = boundaries[:-1], boundaries[1:]
        span_offsets = np.searchsorted(boundaries, offsets)
        text_starts = offsets[parent_indices(span_offsets)]
        fields = [
            starts - text_starts,
            ends - text_starts,
            pa.array(self.languages).take(labels[starts]),
        ]
        return to_list_array(
            span_offsets, pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        )

    def _in_steps(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (slice, probabilities) for each bounded chunk of windows."""
        for start in range(0, windows.shape[1], _WINDOWS_PER_CHUNK):
            chunk = slice(start, start + _WINDOWS_PER_CHUNK)
            yield chunk, self.network.probabilities(windows[:, chunk])


def fit_language_model(
    docs: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on windows sampled from anywhere in the labelled texts that contain a letter.

    Sampled windows are deduplicated. Without training data, the model predicts only `und`.
    """
    window_size = settings.window
    texts = docs.filter(col(lang_col).isNotNull() & _has_letter(text_col)).select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("binary").alias("bytes"),
    )
    num_windows = ceil(length("bytes") / window_size)
    lang_totals = write_intermediate(
        texts.groupBy("lang").agg(
            count("*").alias("texts"), F.sum(num_windows).alias("windows")
        )
    )
    windows_per_lang = settings.max_windows / max(lang_totals.rows.count(), 1)
    keyed = skew_aware_join(texts, lang_totals, ["lang"], "texts").withColumn(
        "key", xxhash64("bytes")
    )
    # Systematic sampling: use a per-language stride and a random starting offset in each text.
    stride = ceil(col("windows") / windows_per_lang)
    start = floor(draw("key", seed=settings.seed) * stride)
    window_indices = when(start < num_windows, sequence(start, num_windows - 1, stride))
    windows = transform(
        window_indices, lambda i: substring("bytes", i * window_size + 1, window_size)
    )
    sample = (
        keyed.select("lang", explode(windows).alias("window"))
        .distinct()
        .orderBy(draw("lang", "window", seed=settings.seed))
        .limit(settings.max_windows)
        .collect()
    )
    if not sample:
        untrained_network = Network.untrained(
            1, 1, np.random.default_rng(settings.seed)
        )
        return LanguageModel((UNDETERMINED,), untrained_network)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    inputs, _, _ = split_into_windows(
        [bytes(row.window) for row in sample], window_size
    )
    hyperparams = (
        settings.hidden,
        settings.steps,
        settings.batch,
        settings.rate,
        settings.seed,
    )
    return LanguageModel(tuple(languages.tolist()), train(inputs, labels, *hyperparams))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language, and `score`, its pooled probability.

    Ties are broken by language sort order. Texts that are null or contain no letters get `und` with
    a score of 0. Predictions depend only on the text, so duplicate rows get the same result.
    Existing `lang_pred` and `score` columns are overwritten, other columns are preserved, and empty
    input produces empty output.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, model, LanguageModel.pooled, "array<double>"
    )
    probs = predict_udf(text_col)
    max_prob = array_max(probs)
    language = get(
        lit(list(model.languages)), array_position(probs, max_prob).cast("int") - 1
    )
    is_identified = _has_letter(text_col) & (language != UNDETERMINED)
    return docs.withColumns(
        {
            "lang_pred": when(is_identified, language).otherwise(UNDETERMINED),
            "score": when(is_identified, max_prob).otherwise(0.0),
        }
    )


def label_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_spans`: (start, end, lang) spans that cover the text's UTF-8 bytes, end exclusive.

    Null and empty texts have no spans. An existing `lang_spans` column is overwritten.
    """
    return_type = "array<struct<start: bigint, end: bigint, lang: string>>"
    spans_udf = make_text_udf(
        docs.sparkSession, model, LanguageModel.spans, return_type
    )
    return docs.withColumn("lang_spans", spans_udf(text_col))


def split_into_windows(
    texts: list[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (padded matrix of time steps by windows, text index of each window, text lengths)."""
    lengths = np.fromiter(map(len, texts), np.int64)
    window_offsets = sizes_to_offsets(-(-lengths // window_size))
    text_idx = parent_indices(window_offsets)
    remaining = lengths[text_idx] - window_size * (
        np.arange(len(text_idx)) - window_offsets[text_idx]
    )
    windows = np.full((len(text_idx), window_size), PADDING_TOKEN, np.int16)
    windows[np.arange(window_size) < remaining[:, None]] = np.frombuffer(
        b"".join(texts), np.uint8
    )
    return np.ascontiguousarray(windows.T), text_idx, lengths


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")
