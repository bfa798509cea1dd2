"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.backoff_lm import StupidBackoff
from creditloom.llm.embedding_dedup import find_near_duplicate_vectors
from creditloom.llm.host_quality import evaluate_quality
from creditloom.llm.jaccard_join import ChosenPathJoin
from creditloom.llm.language_id import LanguageIdentifier
from creditloom.llm.license_scan import LicenseScanner
from creditloom.llm.mixing import MixPlan, plan_mix, repeating_weights
from creditloom.llm.piece_codec import PieceCodec
from creditloom.llm.relations import repartition_small_input
from creditloom.llm.token_counts import TokenCountCache
from creditloom.llm.tokenizer_files import resolve_tokenizer_path
from creditloom.llm.toxicity import ToxicityScorer
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (3, 1, 2)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(_read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def is_toxicity_holdout() -> Column:
    """Flag the 20% of documents whose labels are held out to evaluate toxicity scores."""
    return _in_fold(0, 5)


def is_language_holdout() -> Column:
    """Flag the 25% of documents held out to evaluate language predictions."""
    return _in_fold(2, 4)


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityScorer:
    labels = _read_table(docs.sparkSession, data_dir, "labels")
    return ToxicityScorer.fit(docs, labels.filter(~is_toxicity_holdout()))


def fit_languages(docs: DataFrame) -> LanguageIdentifier:
    return LanguageIdentifier.fit(docs.filter(~is_language_holdout()))


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a training mix 1.5 times the corpus size, with at most two epochs per source."""
    return plan_mix(
        docs, repeating_weights(SOURCE_WEIGHTS), total_share=1.5, max_epochs=2
    )


def encode_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    encoded = PieceCodec.load(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).encode(docs)
    return encoded.withColumn("n_pieces", F.size("ids").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filters."""
    evaluated = evaluate_quality(
        read_documents(spark, data_dir), origin="source"
    ).documents
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_failure_rate", "host_rejected"),
        F.array_join("failed_rules", "|").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_documents(spark, data_dir)).shares


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence and the matching paragraphs."""
    docs = read_documents(spark, data_dir)
    return LicenseScanner.fit(docs).scan(docs)


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's top four segmentations and whether decoding restores its text."""
    return encode_pieces(read_documents(spark, data_dir), tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the non-holdout labels."""
    docs = read_documents(spark, data_dir)
    scored = docs.select("doc_id", fit_toxicity(docs, data_dir).score().alias("found"))
    return scored.select(
        "doc_id",
        is_toxicity_holdout(),
        "found.score",
        (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("found.clauses").alias("n_clauses"),
        "found.matched_weight",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.9 and mark one vector to keep in each."""
    return find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window.

    With a `cache_dir`, later runs encode only new texts. Without one, the cache starts empty.
    """
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    cache = TokenCountCache(resolve_output_folder(spark, cache_dir), tokenizer_path)
    counts = cache.count_tokens(read_documents(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram Stupid Backoff model."""
    return StupidBackoff().score(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_documents(spark, data_dir)
    predictions = docs.select("doc_id", fit_languages(docs).identify().alias("found"))
    return predictions.select("doc_id", is_language_holdout(), "found.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at 5-word shingle Jaccard >= 0.8."""
    return ChosenPathJoin().classes(read_documents(spark, data_dir))
