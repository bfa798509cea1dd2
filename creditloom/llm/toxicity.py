"""Toxicity scoring based on clauses matched by a weighted pattern grammar.

Labels serve two purposes. They set the insult lexicon weights, which extends the grammar to
languages and slang that its seed words don't cover, and they calibrate the probability that a
document is toxic given its matched weight and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import seeded_hash
from creditloom.llm.calibration import fit_logistic, sigmoid
from creditloom.llm.relations import with_join_hint
from creditloom.llm.shingles import build_shingle_sets
from creditloom.llm.texts import (
    Kernel,
    Words,
    extend,
    factorize,
    fold_case,
    is_alphanumeric,
    offsets_to_segment_ids,
    map_texts,
    find_indices,
    split_words,
    iter_text_slices,
)
from creditloom.llm.toxicity_grammar import (
    INSULT,
    MATCH,
    PAUSE,
    QUOTE,
    SEED_INSULTS,
    VIOLENCE,
    WORD,
    WORD_CLASSES,
    clause_grammar,
)
from creditloom.settings import SEED
from creditloom.sources.scratch import store
from creditloom.sources.tables import union_by_name

_CLAUSE_ENDS = np.array(list(map(ord, ".!?;\n。！？")), np.uint32)
_PUNCTUATION_CLASSES = dict.fromkeys(",:", PAUSE) | dict.fromkeys('"“”„«»', QUOTE)

# The intercept (log-odds with no match) and the coefficients for match strength and density. They
# are the defaults without labels, and regularisation keeps a fit on few labels close to them.
_PRIOR_SLOPES = (-4.0, 5.0, 1.0)
_PULL_TO_PRIOR = 0.3
# Added to each document's word count when computing match density.
_LENGTH_SMOOTHING = 50

# Minimum ratio of toxic to clean frequency for a word to be learned as an insult.
_MIN_RATE_RATIO = 20
# A lexicon entry of this many letters plus a wildcard is a stem, matching all forms of a word.
STEM_LETTERS, ANY_ENDING = 5, "*"
# Cap on a word's count per document, since further repeats add no evidence.
_USES_PER_DOCUMENT = 3

_SCORES_SCHEMA = (
    "score double, matched_weight double, n_words long, "
    "clauses array<struct<start: int, end: int, weight: double>>"
)


def _build_features(matched_weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    density = np.log1p(100 * matched_weight / (n_words + _LENGTH_SMOOTHING))
    return np.column_stack([np.ones(len(n_words)), -np.expm1(-matched_weight), density])


def _stem_words(words: Words) -> Words:
    """Truncate words to their stems. Words shorter than a stem get hash 0."""
    has_stem = words.ends - words.starts >= STEM_LETTERS
    codes = words.codes[words.starts[has_stem] + np.arange(STEM_LETTERS)[:, np.newaxis]]
    letters = fold_case(codes.ravel(), is_alphanumeric).reshape(codes.shape)
    hashes = np.zeros_like(words.hashes)
    hashes[has_stem] = reduce(extend, letters)
    return words._replace(hashes=hashes, ends=words.starts + STEM_LETTERS * has_stem)


class _ClauseMatcher:
    """Matches clauses against the grammar. A match requires an insulting or violent word."""

    def __init__(self, insults: dict[str, float]):
        lexicon = {
            word: (kind, 1.0)
            for kind, terms in WORD_CLASSES.items()
            for word in terms.split()
        }
        lexicon |= {word: (INSULT, weight) for word, weight in insults.items()}
        tokens = split_words(list(lexicon))
        is_stem = [ANY_ENDING in word for word in lexicon]
        self._hashes = np.where(is_stem, _stem_words(tokens).hashes, tokens.hashes)
        # Index -1 is the fallback for out-of-vocabulary words.
        self._entries = [*lexicon.values(), (WORD, 1.0)]
        self._can_match = np.array(
            [kind in (INSULT, VIOLENCE) for kind, _ in self._entries]
        )
        self._grammar = clause_grammar()

    def matches(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Return the character span and weight of each matched clause, grouped by text."""
        entry_ids = find_indices(self._hashes, words.hashes)
        entry_ids = np.where(
            entry_ids < 0,
            find_indices(self._hashes, _stem_words(words).hashes),
            entry_ids,
        )
        breaks = np.flatnonzero(np.isin(words.codes, _CLAUSE_ENDS, kind="sort"))
        bounds = np.append(0, np.searchsorted(words.starts, breaks))
        results = [[] for _ in words.offsets[1:]]
        triggers = np.flatnonzero(self._can_match[entry_ids])
        for clause_idx in np.unique(np.searchsorted(bounds, triggers, "right")):
            clause = range(bounds[clause_idx - 1], bounds[clause_idx])
            last_break = breaks[clause_idx - 2] if clause_idx > 1 else 0
            symbols, weights = zip(*self._tape(words, entry_ids, clause, last_break))
            arcs = zip(self._grammar.run(symbols), weights)
            if total := sum(
                arc.weight * weight for arc, weight in arcs if arc.output == MATCH
            ):
                text_idx = np.searchsorted(words.offsets, clause[0], "right") - 1
                span = np.array([words.starts[clause[0]], words.ends[clause[-1]]])
                results[text_idx].append(
                    (*(span - words.text_starts[text_idx]).tolist(), total)
                )
        return results

    def _tape(self, words: Words, entry_ids: np.ndarray, clause: range, start: int):
        """Yield the class and lexicon weight of each word and punctuation mark in a clause."""
        for word_idx in clause:
            for code in words.codes[start : words.starts[word_idx]].tolist():
                if punctuation_class := _PUNCTUATION_CLASSES.get(chr(code)):
                    yield punctuation_class, 1.0
            yield self._entries[entry_ids[word_idx]]
            start = words.ends[word_idx]


def _compute_minhash(texts: list[str]) -> list:
    """Compute one MinHash per text. Near-duplicates usually get the same value."""
    return [
        [
            int(hashes[0] >> 1) if len(hashes) else 0
            for hashes in build_shingle_sets(texts, 5)
        ]
    ]


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_per_class: int, seed: int
) -> DataFrame:
    """Sample (toxic, text) rows per class, dropping near-duplicates that would inflate counts."""
    sort_key = seeded_hash(seed, "toxicity", "doc_id")
    sampled = union_by_name(
        labels.filter(F.col("toxic") == label).orderBy(sort_key).limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        with_join_hint(sampled, 2 * max_per_class), "doc_id"
    )
    hashed = texts.withColumn(
        "family", map_texts("text", lambda: _compute_minhash, "key long")["key"]
    )
    first_text = F.min_by("text", F.xxhash64("doc_id", "text")).alias("text")
    return store(hashed.groupBy("family", "toxic").agg(first_text).drop("family"))


def _count_words_by_label(
    words: Words, toxic: np.ndarray, joined_text: str, suffix: str
) -> pa.RecordBatch:
    """Count each word's occurrences in toxic and clean texts, and the toxic texts containing it."""
    word_ids, unique_indices = factorize(words.hashes)
    pairs, counts = np.unique(
        offsets_to_segment_ids(words.offsets) << 32 | word_ids, return_counts=True
    )
    is_toxic, counts = toxic[pairs >> 32], counts.clip(max=_USES_PER_DOCUMENT)
    totals = [
        np.bincount(pairs & 0xFFFFFFFF, weights, len(unique_indices)).astype(np.int64)
        for weights in (counts * is_toxic, counts * (1 - is_toxic), is_toxic)
    ]
    spans = zip(
        words.starts[unique_indices].tolist(), words.ends[unique_indices].tolist()
    )
    terms = pa.array(
        [joined_text[start:end] + suffix for start, end in spans], pa.string()
    )
    columns = [words.hashes[unique_indices].view(np.int64), terms, *totals]
    return pa.record_batch(columns, ["key", "word", "in_toxic", "in_clean", "n_toxic"])


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span, texts in iter_text_slices(batch["text"], 2 << 20):
            words = split_words(texts)
            toxic = batch["toxic"][span].to_numpy()
            yield _count_words_by_label(
                words, toxic, joined_text := "\n".join(texts), ""
            )
            yield _count_words_by_label(
                _stem_words(words), toxic, joined_text, ANY_ENDING
            )


def _learn_insults(
    sample: DataFrame, toxic_rate: float, max_insults: int
) -> dict[str, float]:
    """Learn confidence weights for the seed insults and for words and stems predicting toxicity."""
    schema = "key long, word string, in_toxic long, in_clean long, n_toxic long"
    sums = [F.sum(name).alias(name) for name in ("in_toxic", "in_clean", "n_toxic")]
    by_word = (
        sample.mapInArrow(_count_words_in_batches, schema)
        .filter("key != 0")
        .groupBy("key")
    )
    words = store(by_word.agg(F.max("word").alias("word"), *sums).drop("key"))
    total_toxic, total_clean, n_words = words.agg(*sums[:2], F.count("*")).first()
    insults = dict.fromkeys(SEED_INSULTS, 1.0)
    if not (total_toxic and total_clean):
        return insults

    count = F.col("in_toxic") + F.col("in_clean")
    expected_share = total_toxic / (total_toxic + total_clean)
    llr = sum(
        F.coalesce(F.col(column) * F.log(F.col(column) / (count * share)), F.lit(0.0))
        for column, share in (
            ("in_toxic", expected_share),
            ("in_clean", 1 - expected_share),
        )
    )
    # Correct the log-likelihood ratio (LLR) threshold for multiple testing: by Zipf's law, about
    # n_words / count ** 2 words have the same frequency, and none should pass by chance.
    is_significant = (
        llr > F.log(F.greatest(2 * n_words / count**2, F.lit(1000)))
    ) & (F.col("n_toxic") > 1)
    is_predictive = (
        F.col("in_toxic") / total_toxic
        > _MIN_RATE_RATIO * F.col("in_clean") / total_clean
    )
    is_seed = F.lower("word").isin(SEED_INSULTS)
    ranked = words.filter(is_seed | (is_significant & is_predictive)).orderBy(
        ~is_seed, -llr, "word"
    )
    candidates = {
        "".join(char.lower()[0] for char in word): np.array(
            [toxic, clean * total_toxic / total_clean]
        )
        for word, toxic, clean, _ in ranked.limit(
            len(SEED_INSULTS) + max_insults
        ).collect()
    }
    # A stem only matches forms without their own entry, so subtract the counts of those with one.
    for word, class_counts in candidates.items():
        if word != (stem := word[:STEM_LETTERS] + ANY_ENDING) and stem in candidates:
            candidates[stem] -= class_counts
    for word, (toxic, clean) in candidates.items():
        if (is_seed_word := word in SEED_INSULTS) or toxic > max(
            _MIN_RATE_RATIO * clean, 1
        ):
            # Counts are class-balanced up to here. Rescale the clean count to the true class ratio.
            adjusted_clean = clean * (1 - toxic_rate) / toxic_rate
            insults[word] = float((toxic + is_seed_word) / (toxic + adjusted_clean + 1))
    return insults


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores text using weighted lowercase insults (words or stems) and logistic calibration."""

    insults: dict[str, float]
    slopes: tuple[float, ...] = _PRIOR_SLOPES

    def __post_init__(self):
        stems = [word for word in self.insults if ANY_ENDING in word]
        all_single_words = (np.diff(split_words(list(self.insults)).offsets) == 1).all()
        if not all_single_words or any(
            stem[STEM_LETTERS:] != ANY_ENDING for stem in stems
        ):
            raise ValueError(
                f"an insult is one word, or {STEM_LETTERS} letters and a star"
            )

    @classmethod
    def untrained(cls) -> "ToxicityScorer":
        return cls(dict.fromkeys(SEED_INSULTS, 1.0))

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = 10_000,
        max_insults: int = 5000,
        seed: int = SEED,
    ) -> "ToxicityScorer":
        """Fit a scorer on at most `max_per_class` (doc_id, text) rows from each class.

        `labels` has columns (doc_id, toxic). Labels other than 0 and 1, or with no matching
        document, are ignored. Conflicting labels resolve to toxic. Returns an untrained scorer
        unless both classes are present.
        """
        valid = labels.filter("toxic IN (0, 1)").join(
            docs.select("doc_id"), "doc_id", "semi"
        )
        labels = store(
            valid.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        )
        counts = labels.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)")
        class_sizes = np.array(counts.first())
        if not class_sizes.all():
            return cls.untrained()
        sample = _sample_labelled_documents(docs, labels, max_per_class, seed)
        scorer = cls(
            _learn_insults(sample, class_sizes[1] / class_sizes.sum(), max_insults)
        )

        scored = sample.select("toxic", scorer.score().alias("found"))
        rows = sorted(
            scored.select("toxic", "found.matched_weight", "found.n_words").collect()
        )
        toxic, matched_weight, n_words = map(np.array, zip(*rows))
        sample_weights = (class_sizes / np.bincount(toxic))[toxic]
        features = _build_features(matched_weight, n_words)
        prior = np.array(_PRIOR_SLOPES)
        coefficients = fit_logistic(
            features, toxic, sample_weights, prior, _PULL_TO_PRIOR
        )
        return replace(scorer, slopes=tuple(coefficients.tolist()))

    def score(self, text: Column | str = "text") -> Column:
        """Score each full text as a struct of `score`, `matched_weight`, `n_words` and `clauses`.

        `score` is the probability that the text is toxic, and `clauses` lists the matched character
        spans with their weights. Null or empty text scores the same as text with no matches.
        """
        return map_texts(text, self._kernel, _SCORES_SCHEMA)

    def _kernel(self) -> Kernel:
        matcher = _ClauseMatcher(self.insults)

        def score_batch(texts: list[str]) -> list:
            words = split_words(texts)
            clauses = matcher.matches(words)
            n_words = np.diff(words.offsets)
            weights = np.array(
                [sum(weight for *_, weight in matches) for matches in clauses], float
            )
            return [
                sigmoid(_build_features(weights, n_words) @ self.slopes),
                weights,
                n_words,
                clauses,
            ]

        return score_batch
