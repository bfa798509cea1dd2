"""Licence detection with a paragraph classifier.

A multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a
licence family, `unknown` (licence text of no known family) or `none`. A family is accepted only if
its calibrated probability is high enough and the paragraph contains most of one of its templates.
Otherwise the paragraph is reported as `unknown` for manual review.

The corpus has no licence labels, so training examples are synthesized by paraphrasing the templates
and inserting them into corpus paragraphs. Ordinary corpus paragraphs serve as examples of `none`.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import seeded_hash
from creditloom.llm import license_templates as wordings
from creditloom.llm.calibration import fit_inverse_temperature, log_softmax
from creditloom.llm.columns import bind
from creditloom.llm.texts import (
    extend,
    offsets_to_segment_ids,
    map_texts,
    find_indices,
    split_words,
)
from creditloom.settings import SEED
from creditloom.sources.small import create_small_table

NONE, UNKNOWN = "none", "unknown"

# A line break ends a paragraph after the end of a sentence or before a blank line. Other line
# breaks are treated as line wrapping, which is common in licence headers.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"

_EXAMPLES_PER_WORDING = 60
_JUMBLES_PER_WORDING = 10
_SHORTEST_QUOTE, _LONGEST_EXAMPLE = 12, 4000
_CALIBRATE_EVERY = 5

_NOTICES_SCHEMA = (
    "notices array<struct<start: int, end: int, family: string, probability: double, "
    "template_share: double>>"
)


def _hash_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word unigram and bigram.

    All numbers map to one token, since a version or a year does not change a licence's family.
    """
    words = split_words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    hashes = np.where(
        words.codes[words.starts] - ord("0") < 10, np.uint64(1), words.hashes
    )
    is_same_text = text_ids[1:] == text_ids[:-1]
    bigram_hashes = extend(hashes[:-1], hashes[1:])[is_same_text]
    return np.append(text_ids, text_ids[1:][is_same_text]), np.append(
        hashes, bigram_hashes
    )


@dataclass(frozen=True)
class _Features:
    """A binary CSR matrix with one row per text and one column per vocabulary n-gram."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], vocabulary: np.ndarray) -> "_Features":
        rows, hashes = _hash_ngrams(texts)
        columns = find_indices(vocabulary, hashes)
        cells = np.sort((rows << 32 | columns)[columns >= 0])
        cells = cells[np.diff(cells, prepend=-1) > 0]
        return cls(
            cells & 0xFFFFFFFF, np.searchsorted(cells >> 32, np.arange(len(texts) + 1))
        )

    def row(self, index: int) -> np.ndarray:
        return self.columns[self.offsets[index] : self.offsets[index + 1]]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        is_nonempty = np.diff(self.offsets) > 0
        product = np.zeros((len(is_nonempty), matrix.shape[1]))
        product[is_nonempty] = np.add.reduceat(
            matrix[self.columns], self.offsets[:-1][is_nonempty]
        )
        return product


def _generate_paraphrases(template: str) -> list[str]:
    variants = (
        template.replace(wordings.GRANT_PHRASE, prefix)
        for prefix in wordings.NOTICE_PREFIXES
    )
    return list(dict.fromkeys([template, *variants]))


@dataclass(frozen=True)
class _Templates:
    """N-gram weights for the templates of all families, normalized to sum to 1 per template."""

    families: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, templates: Mapping[str, Sequence[str]], vocabulary: np.ndarray
    ) -> "_Templates":
        """Weight n-grams by inverse family frequency, so licence names get the highest weight."""
        pairs = [
            (name, text)
            for name, family_templates in templates.items()
            for template in family_templates
            for text in _generate_paraphrases(template)
        ]
        families = np.array([name for name, _ in pairs])
        texts = [text for _, text in pairs]
        features = _Features.of(texts, vocabulary)
        has_ngram = np.zeros((len(vocabulary), len(texts)))
        has_ngram[features.columns, offsets_to_segment_ids(features.offsets)] = 1
        family_counts = sum(
            has_ngram[:, families == name].any(axis=1) for name in templates
        )
        weights = has_ngram / np.maximum(family_counts, 1)[:, np.newaxis]
        return cls(families, (weights / weights.sum(axis=0)).astype(np.float32))

    def best_share(self, columns: np.ndarray, family: str | None = None) -> float:
        """Return a text's highest weighted template coverage, optionally within one family."""
        shares = self.weights[columns].sum(axis=0)
        max_share = shares.max(
            initial=0, where=family is None or self.families == family
        )
        return round(float(max_share), 6)


def _sample_paragraphs(docs: DataFrame, limit: int, seed: int) -> list[str]:
    """Sample one random paragraph from each of up to `limit` random documents."""
    sort_key = seeded_hash(seed, "licences", "doc_id")
    sampled_keys = docs.select(sort_key.alias("turn")).orderBy("turn").limit(limit)
    cutoff_row = sampled_keys.agg(F.max("turn")).first()
    sampled_docs = docs.filter(sort_key <= F.lit(cutoff_row[0]))

    def pick_paragraph(parts: Column) -> Column:
        return F.get(parts, F.pmod(sort_key, F.size(parts)).cast("int"))

    paragraphs = sampled_docs.select(
        bind(F.split("text", _PARAGRAPH_BREAK), pick_paragraph).alias("paragraph")
    )
    valid_df = paragraphs.filter(F.length("paragraph") <= _LONGEST_EXAMPLE)
    return [
        row[0]
        for row in valid_df.orderBy(F.xxhash64("paragraph")).limit(limit).collect()
    ]


def _augment_wording(
    template: str, prose: Sequence[str], rng: random.Random
) -> Iterator[str]:
    """Yield variants of a template that are paraphrased, truncated or surrounded by other text."""

    def sample_prose(probability: float) -> str:
        return rng.choice(prose) if rng.random() < probability else ""

    for _ in range(_EXAMPLES_PER_WORDING):
        words = (
            rng.choice(_generate_paraphrases(template)).replace("*", "anyname").split()
        )
        suffix = rng.choice(wordings.NOTICE_SUFFIXES) if rng.random() < 0.3 else ""
        n_words = rng.randint(min(len(words), _SHORTEST_QUOTE), len(words))
        excerpt = words[:n_words] if rng.random() < 0.3 else words[-n_words:]
        yield " ".join([sample_prose(0.4), *excerpt, suffix, sample_prose(0.3)])


def _generate_shuffled_negatives(
    templates: Sequence[str], rng: random.Random
) -> Iterator[str]:
    """Yield negatives that mix template words with filler, so the model learns to match phrases."""
    filler = " ".join(wordings.HARD_NEGATIVES).split()
    for words in map(str.split, _JUMBLES_PER_WORDING * list(templates)):
        sampled_words = rng.sample(words, rng.randint(1, min(len(words), 4)))
        yield " ".join(f"{word} {rng.choice(filler)} and" for word in sampled_words)


def _fit_logistic_regression(
    spark: SparkSession, features: _Features, labels: Sequence[int], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an MLlib logistic regression. Return its weights (features x classes) and intercepts."""
    rows = [(label, list(map(str, features.row(i)))) for i, label in enumerate(labels)]
    examples = create_small_table(
        spark, rows, "label int, ngrams array<string>"
    ).coalesce(1)
    vocabulary = list(map(str, range(n_features)))
    train_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features"
    ).transform(examples)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    model = estimator.fit(train_df)
    return model.coefficientMatrix.toArray().T.copy(), model.interceptVector.toArray()


@dataclass(frozen=True)
class LicenseScanner:
    """A trained paragraph classifier and the templates used to verify its predictions."""

    classes: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    templates: _Templates
    sharpness: float = 1.0
    min_probability: float = 0.6
    min_template_share: float = 0.6

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] | None = None,
        max_paragraphs: int = 3000,
        seed: int = SEED,
    ) -> "LicenseScanner":
        """Train on `templates`, keyed by family, and at most `max_paragraphs` paragraphs of `docs`.

        Sampled paragraphs that resemble a notice are excluded. Every fifth example is held out for
        probability calibration. An empty corpus still produces a scanner.
        """
        templates = templates or wordings.TEMPLATES
        notices = {UNKNOWN: wordings.OTHER_LICENSES, **templates}
        texts_by_class = {NONE: wordings.HARD_NEGATIVES, **notices}
        paraphrases = [
            text
            for group in texts_by_class.values()
            for template in group
            for text in _generate_paraphrases(template)
        ]
        vocabulary = np.unique(_hash_ngrams(paraphrases + wordings.NOTICE_SUFFIXES)[1])
        matcher = _Templates.of(notices, vocabulary)

        paragraphs = _sample_paragraphs(docs, max_paragraphs, seed)
        features = _Features.of(paragraphs, vocabulary)
        prose = [
            text
            for i, text in enumerate(paragraphs)
            if matcher.best_share(features.row(i)) < 0.5
        ]
        rng = random.Random(seed)
        negatives = _generate_shuffled_negatives(
            [template for group in notices.values() for template in group], rng
        )
        examples = [
            (0, text) for text in [*prose, *negatives, *_EXAMPLES_PER_WORDING * [""]]
        ] + [
            (label, text)
            for label, group in enumerate(texts_by_class.values())
            for template in group
            for text in _augment_wording(template, prose + wordings.HARD_NEGATIVES, rng)
        ]
        holdout_labels, holdout_texts = zip(*examples[::_CALIBRATE_EVERY])
        del examples[::_CALIBRATE_EVERY]
        labels, texts = zip(*examples)

        train_features = _Features.of(texts, vocabulary)
        params = _fit_logistic_regression(
            docs.sparkSession, train_features, labels, len(vocabulary)
        )
        uncalibrated = cls(list(texts_by_class), vocabulary, *params, matcher)
        logits = uncalibrated._logits(_Features.of(holdout_texts, vocabulary))
        return replace(
            uncalibrated,
            sharpness=fit_inverse_temperature(logits, np.array(holdout_labels)),
        )

    def notices(self, text: Column | str = "text") -> Column:
        """Return the licence notices in each full text, in order. Null or empty texts have none.

        Each notice has its character span, its `family`, the calibrated `probability` of the most
        likely notice class, and `template_share`, the paragraph's template coverage for that class.
        """
        return map_texts(text, lambda: self._scan, _NOTICES_SCHEMA)["notices"]

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `license`, `families` and `notices` for each row of (doc_id, text).

        `license` is the family of the first confirmed notice, else `unknown` if there is any
        notice, else `none`. Duplicate rows and null ids are preserved; other columns are ignored.
        """
        notices_df = docs.select("doc_id", self.notices().alias("notices"))
        families = F.col("notices.family")
        confirmed = F.array_remove(families, UNKNOWN)
        return notices_df.select(
            "doc_id",
            F.coalesce(F.get(confirmed, 0), F.get(families, 0), F.lit(NONE)).alias(
                "license"
            ),
            F.sort_array(F.array_distinct(families)).alias("families"),
            "notices",
        )

    def _logits(self, features: _Features) -> np.ndarray:
        return self.sharpness * (features.times(self.weights) + self.intercepts)

    def _scan(self, texts: list[str]) -> list:
        paragraphs, positions = [], []
        for text_idx, text in enumerate(texts):
            parts = re.split(_PARAGRAPH_BREAK, text)
            starts = accumulate(
                (len(paragraph) + 1 for paragraph in parts[:-1]), initial=0
            )
            paragraphs += parts
            positions += [(text_idx, start) for start in starts]

        features = _Features.of(paragraphs, self.vocabulary)
        probs = np.exp(log_softmax(self._logits(features)))
        notices = [[] for _ in texts]
        for i in np.flatnonzero(probs[:, 0] < 0.5).tolist():
            best_idx = 1 + probs[i, 1:].argmax()
            share = self.templates.best_share(features.row(i), self.classes[best_idx])
            is_confirmed = (
                probs[i, best_idx] >= self.min_probability
                and share >= self.min_template_share
            )
            (text_idx, start), family = positions[i], (
                self.classes[best_idx] if is_confirmed else UNKNOWN
            )
            end = start + len(paragraphs[i])
            notices[text_idx].append((start, end, family, probs[i, best_idx], share))
        return [notices]
