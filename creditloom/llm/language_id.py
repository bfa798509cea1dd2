"""Language identification: predict the language whose character model has the lowest cross-entropy.

A text is rejected if its lowest cross-entropy is far above the baseline for that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import seeded_hash, seeded_uniform
from creditloom.llm.calibration import fit_inverse_temperature, log_softmax
from creditloom.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharModel,
    extract_char_ngrams,
    compute_cross_entropies,
    estimate_char_model,
)
from creditloom.llm.relations import with_join_hint, lookup_join
from creditloom.llm.texts import (
    as_binaries,
    unpack_binaries,
    map_texts,
    iter_text_slices,
)
from creditloom.settings import SEED
from creditloom.sources.scratch import store

UNDETERMINED = "und"

# Hold out every fifth sampled document per language for calibration and train on the rest.
_CALIBRATE_EVERY = 5
# Length in symbols at which sampling noise affects cross-entropy as much as topic and style do.
_RELIABILITY_SMOOTHING_LENGTH = 100


def _reliability(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(lengths / (lengths + _RELIABILITY_SMOOTHING_LENGTH))[:, np.newaxis]


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                unique_ngrams, ngram_ids, _ = extract_char_ngrams(texts, order)
                symbols = unique_ngrams.astype(np.uint32).ravel()
                offsets = np.arange(len(unique_ngrams) + 1) * order
                ngrams = as_binaries(symbols, offsets).cast(pa.binary())
                columns = [
                    pa.repeat(lang, len(unique_ngrams)),
                    ngrams,
                    np.bincount(ngram_ids),
                ]
                yield pa.record_batch(columns, ["lang", "ngram", "n"])


def _sample_by_language(
    labelled: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Sample distinct texts, roughly balanced by language. `place` is a random rank per language."""
    labelled = labelled.filter("doc_id IS NOT NULL AND lang IS NOT NULL")
    counts = store(labelled.groupBy("lang").count())
    with_counts = lookup_join(
        labelled.select("doc_id", "lang"), counts, "lang", counts.count(), "doc_id"
    )
    sort_key = seeded_uniform(seed, "language", "doc_id") * F.col("count")
    sampled_ids = (
        with_counts.orderBy(sort_key, "doc_id").limit(max_documents).select("doc_id")
    )
    texts = labelled.join(
        with_join_hint(sampled_ids, max_documents), "doc_id", "semi"
    ).select("lang", "text")
    window = Window.partitionBy("lang").orderBy(
        seeded_hash(seed, "calibration", "text")
    )
    valid_texts = texts.filter(F.col("text").rlike(r"\p{L}")).distinct()
    return store(valid_texts.withColumn("place", F.row_number().over(window)))


def _estimate_models(
    train_df: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharModel]:
    schema = "lang string, ngram binary, n long"
    partial_counts = train_df.mapInArrow(partial(_count_ngrams, order), schema)
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    max_per_lang = max(max_ngrams // max(train_df.filter("place = 1").count(), 1), 1)
    top_ngrams = (
        counts.withColumn("rank", rank).filter(F.col("rank") <= max_per_lang).toArrow()
    )
    models = {}
    for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
        lang_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
        symbols, _ = unpack_binaries(lang_ngrams["ngram"].combine_chunks(), np.uint32)
        models[lang] = estimate_char_model(
            symbols.astype(np.uint64).reshape(-1, order), lang_ngrams["n"].to_numpy()
        )
    return models


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language Kneser-Ney character models and their calibration parameters."""

    languages: list[str]
    models: list[CharModel]
    # Baseline cross-entropy of each model on its own language, in bits per symbol.
    usual_bits: np.ndarray
    # Without calibration, only texts that consist mostly of unseen characters are rejected.
    max_excess: float = np.log2(ALPHABET_SIZE) * 0.6
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        order: int = 4,
        max_documents: int = 5000,
        max_ngrams: int = 1_000_000,
        false_rejection_rate: float = 0.002,
        seed: int = SEED,
    ) -> "LanguageIdentifier":
        """Train on at most `max_documents` rows of (doc_id, text, lang).

        The sample is balanced across languages, so rare languages keep all their documents.
        `max_ngrams` is split equally among languages and bounds the model size sent to tasks. Rows
        with a null id, a null language or no letters are ignored, and texts are deduplicated.
        """
        sample = _sample_by_language(labelled, max_documents, seed)
        is_holdout = F.col("place") % _CALIBRATE_EVERY == 0
        models = _estimate_models(sample.filter(~is_holdout), order, max_ngrams)
        uncalibrated = cls(list(models), list(models.values()), np.zeros(len(models)))
        return (
            uncalibrated._calibrated(sample.filter(is_holdout), false_rejection_rate)
            if models
            else uncalibrated
        )

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of `lang_pred`, `score`, `bits_per_char` and `rejected` per full text.

        `score` is the calibrated probability of `lang_pred` among the trained languages; ties are
        broken by language name. `rejected` is true if the text matches none of them.
        Null texts and texts without letters are rejected as `und` with score 0, as is every text
        if no models were trained.
        """
        schema = (
            "lang_pred string, score double, bits_per_char double, rejected boolean"
        )
        return map_texts(text, lambda: self._decide, schema)

    def _excess(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the cross-entropy above each language's baseline, discounted for short texts."""
        return (bits - self.usual_bits) * _reliability(lengths)

    def _measure(self, texts: list[str]) -> list:
        bits, lengths = compute_cross_entropies(self.models, texts)
        return [bits.tolist(), lengths]

    def _decide(self, texts: list[str]) -> list:
        if not self.models:
            return [len(texts) * [value] for value in (UNDETERMINED, 0.0, None, True)]
        bits, lengths = compute_cross_entropies(self.models, texts)
        best_idx = np.arange(len(texts)), bits.argmin(axis=1)
        scores = np.exp(log_softmax(-self.sharpness * bits * _reliability(lengths)))
        is_blank = np.array([not any(map(str.isalpha, text)) for text in texts])
        return [
            [
                UNDETERMINED if blank else self.languages[i]
                for blank, i in zip(is_blank, best_idx[1])
            ],
            np.where(is_blank, 0.0, scores[best_idx]),
            pa.array(bits[best_idx], mask=is_blank),
            is_blank | (self._excess(bits, lengths)[best_idx] > self.max_excess),
        ]

    def _calibrated(
        self, holdout_df: DataFrame, false_rejection_rate: float
    ) -> "LanguageIdentifier":
        """Calibrate the scores and the rejection threshold on held-out labelled texts.

        Unknown languages are simulated by scoring each text with the best model of another
        language. The threshold is half the median of that excess cross-entropy, raised if needed
        to stay within `false_rejection_rate`.
        """
        metrics = map_texts(
            "text", lambda: self._measure, "bits array<double>, length long"
        )
        known_lang_df = holdout_df.filter(F.col("lang").isin(self.languages))
        rows = sorted(known_lang_df.select("lang", "place", metrics).collect())
        if not rows:
            return self
        labels = np.array([self.languages.index(row.lang) for row in rows])
        bits, lengths = (
            np.array([row[2][name] for row in rows]) for name in ("bits", "length")
        )
        label_mask = labels[:, np.newaxis] == np.arange(len(self.languages))
        baseline_bits = [
            np.median(column[mask]) if mask.any() else bits[label_mask].max()
            for column, mask in zip(bits.T, label_mask.T)
        ]
        centred = replace(self, usual_bits=np.array(baseline_bits))

        excess = centred._excess(bits, lengths)
        other_lang_excess = np.where(label_mask, np.inf, excess).min(axis=1)
        # With a single language there is no other model, so assume twice the baseline cross-entropy.
        midpoint = (
            np.median(other_lang_excess if len(self.languages) > 1 else baseline_bits)
            / 2
        )
        min_threshold = np.quantile(
            excess[label_mask], 1 - false_rejection_rate, method="higher"
        )
        inverse_temperature = fit_inverse_temperature(
            -bits * _reliability(lengths), labels
        )
        return replace(
            centred,
            max_excess=float(max(midpoint, min_threshold)),
            sharpness=inverse_temperature,
        )
