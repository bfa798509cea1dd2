"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where `docs` is the output of the previous stage and
`sf_dir` is the data directory. Every stage except the last preserves its input columns, whatever
the schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import jobs
from creditloom.llm.jaccard_join import ChosenPathJoin
from creditloom.sources.scratch import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic. Null and empty texts produce no toxicity matches."""
    return docs.filter(
        jobs.fit_toxicity(docs, sf_dir).score()["score"] < jobs.TOXICITY_THRESHOLD
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages learned from `lang`.

    A document's own `lang` label is not used at prediction time, so it may be null or incorrect.
    """
    return docs.filter(~jobs.fit_languages(docs).identify()["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return ChosenPathJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its word budget, returning one row per selected document and epoch.

    The row that exhausts a budget is truncated at that word, and `n_chars` is updated to match.
    """
    mixed_df = jobs.plan_training_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's piece ids, next-best segmentations and a round-trip decoding check."""
    return jobs.encode_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output to shared Parquet for the next."""
    docs = jobs.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
