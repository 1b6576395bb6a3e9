"""Language identification: logistic regression on TF-IDF character n-grams, trained by FTRL.

Document frequencies are counted over all labelled texts. The weights are fitted on a bounded
sample balanced across languages, of which a fifth is held out to calibrate the scores.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    col,
    create_map,
    desc,
    explode,
    lit,
    when,
    xxhash64,
)

from scorebox.llm.batches import map_texts
from scorebox.llm.char_ngrams import FEATURES, WINDOW, NgramCounts, count_ngrams
from scorebox.llm.ftrl import FtrlConfig, fit_temperature, softmax

UNDETERMINED = "und"

# Leaves room in one window for the spaces that pad each text in a slice.
_SLICE_BYTES = WINDOW * 15 // 16


@dataclass(frozen=True)
class LanguageModel:
    """A sparse language classifier. Features with no nonzero weight share row 0 of `weights`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: NgramCounts) -> np.ndarray:
        """Return uncalibrated logits of shape `(n_texts, n_languages)`."""
        terms = self.weights.take(self.row_of[counts.feature], axis=0)
        terms *= counts.tf_idf(self.idf)[:, None]
        return np.add.reduceat(terms, counts.bounds[:-1]).astype(np.float64)


def train_language_model(
    docs: DataFrame, sample_rows: int = 6000, learner: FtrlConfig = FtrlConfig()
) -> LanguageModel:
    """Train on the rows of `docs` that have a non-null `lang` and at least one letter in `text`.

    The n-gram counts of at most `sample_rows` distinct texts are collected to the driver. Model size
    depends only on the number of languages. With no usable rows it predicts only `UNDETERMINED`.
    """
    labelled = docs.select("text", col("lang").cast("string"))
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter())
    idf = _inverse_document_frequencies(labelled)
    sample = _balanced_sample(labelled, sample_rows)
    if not len(sample):
        zero_weights = np.zeros((1, 1), np.float32)
        return LanguageModel(
            (UNDETERMINED,), idf, np.zeros(FEATURES, np.int32), zero_weights
        )

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    features, counts = (
        sample[name].combine_chunks() for name in ("features", "counts")
    )
    counts = NgramCounts(
        *map(np.asarray, (features.offsets, features.values, counts.values))
    )
    splits = counts.bounds[1:-1]
    examples = list(
        zip(np.split(counts.feature, splits), np.split(counts.tf_idf(idf), splits))
    )
    # The sample is sorted by language, so this holds out every fifth text of each language.
    holdout_mask = (np.arange(len(labels)) - labels.searchsorted(labels)) % 5 == 4
    train_examples = [
        example for example, is_holdout in zip(examples, holdout_mask) if not is_holdout
    ]
    weights = learner.fit(
        train_examples, labels[~holdout_mask], FEATURES, len(languages)
    )
    logits = np.array(
        [values @ weights[active] for active, values in examples], np.float64
    )
    temperature = fit_temperature(logits[holdout_mask], labels[holdout_mask])

    nonzero_mask = weights.any(axis=1)
    compact_weights = np.vstack([np.zeros_like(weights[:1]), weights[nonzero_mask]])
    feature_to_row = (np.cumsum(nonzero_mask) * nonzero_mask).astype(np.int32)
    return LanguageModel(
        tuple(languages), idf, feature_to_row, compact_weights, temperature
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each full `text`, returning the `keep` columns, `lang_pred` and `score`.

    The score is the calibrated probability; ties go to the first language by name. A text that is
    null or has no letter is `UNDETERMINED` with score 0. Every row gets a result regardless of its
    id, and duplicate rows get the same one. Empty input gives empty output. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        local_model = broadcast_model.value
        probs = softmax(
            local_model.logits(count_ngrams(texts)) / local_model.temperature
        )
        return [
            pa.array(local_model.languages).take(probs.argmax(axis=1)),
            probs.max(axis=1),
        ]

    flagged = docs.select(
        *dict.fromkeys([*keep, "text"]), _has_letter().alias("_readable")
    )
    result_schema = "lang_pred string, score double"
    scored = map_texts(
        flagged, predict, result_schema, [*keep, "_readable"], _SLICE_BYTES
    )
    is_determined = col("_readable") & (col("lang_pred") != UNDETERMINED)
    return scored.select(
        *keep,
        when(is_determined, col("lang_pred"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(is_determined, col("score")).otherwise(0.0).alias("score"),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _with_ngram_counts(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    def count_batch(texts: pa.Array) -> list[pa.Array]:
        offsets, *columns = (part.astype(np.int32) for part in count_ngrams(texts))
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]

    return map_texts(
        docs, count_batch, "features array<int>, counts array<int>", keep, _SLICE_BYTES
    )


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    # Append a sentinel feature to every text; its frequency is the total number of texts.
    feature = explode(array_append("features", FEATURES)).alias("feature")
    counts = (
        _with_ngram_counts(labelled, [])
        .select(feature)
        .groupBy("feature")
        .count()
        .toArrow()
    )
    frequency = np.zeros(FEATURES + 1)
    frequency[counts["feature"].to_numpy()] = counts["count"].to_numpy()
    return (1 + np.log((1 + frequency[-1]) / (1 + frequency[:-1]))).astype(np.float32)


def _balanced_sample(labelled: DataFrame, sample_rows: int) -> pa.Table:
    """Sample at most `sample_rows` texts by hash and return their `lang`, `features` and `counts`."""
    hashed = labelled.withColumn("lot", xxhash64("text") / 2.0**64 + 0.5)
    lang_counts = hashed.groupBy("lang").agg(
        approx_count_distinct("lot").alias("texts")
    )
    lang_counts = (
        lang_counts.orderBy(desc("texts"), "lang").limit(sample_rows).collect()
    )
    if not lang_counts:
        return pa.table({})
    count_by_lang = create_map(*(lit(value) for row in lang_counts for value in row))
    # Approximate each text's rank by hash within its language.
    ranked = hashed.withColumn("place", col("lot") * count_by_lang[col("lang")])
    sampled = ranked.filter(col("place") < sample_rows / len(lang_counts)).distinct()
    featurized = (
        _with_ngram_counts(sampled, ["lang", "place"])
        .orderBy("place", "lang")
        .limit(sample_rows)
    )
    return featurized.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
