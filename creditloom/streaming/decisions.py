"""Streaming jobs that score applications and update decision thresholds as outcomes arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.learning import presets
from creditloom.learning.boosting import Boosting
from creditloom.learning.scorer import MODEL_FOLDER, Scorer
from creditloom.operators.thresholds import select_best_thresholds, score_histogram
from creditloom.plans.evaluation import MODEL_KEYS
from creditloom.plans.inputs import build_applicant_table, load_cleaned_data
from creditloom.plans.scoring import fit_scorer
from creditloom.schemas import DOUBLE, INT, TEXT
from creditloom.settings import RUN_DATE, TEST, TRAIN
from creditloom.sources.scratch import resolve_output_folder, create_scratch_folder
from creditloom.sources.versions import find_current_version
from creditloom.streaming.batch_log import BatchLog
from creditloom.streaming.keyed_table import KeyedTable
from creditloom.streaming.runner import catch_up_by_batch, read_stream

_DECISION_SCHEMA = schemas.schema(
    uid=TEXT, probability=DOUBLE, threshold=DOUBLE, pred=INT
)


def stream_best_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each model's best threshold. State is at most 1,000 counts per model."""
    folder = resolve_output_folder(spark, output_dir) / "best_threshold"
    scores_stream = read_stream(spark, data_dir, "holdout_scores", files_per_batch)
    histogram_stream = score_histogram(scores_stream, MODEL_KEYS)
    schema = select_best_thresholds(histogram_stream, MODEL_KEYS).schema
    table = KeyedTable(folder / "table", MODEL_KEYS, schema, n_buckets=1)

    def upsert_thresholds(counts_df: DataFrame, batch_id: int) -> None:
        table.upsert(select_best_thresholds(counts_df, MODEL_KEYS), batch_id)

    catch_up_by_batch(histogram_stream, "complete", upsert_thresholds, folder)
    return table.read()


def stream_score_applicants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
    settings: Boosting = presets.MAIN,
) -> DataFrame:
    """Score each incoming test application once, using its stored history and a saved model.

    A model is trained first only if the output folder has none, so a restart reuses the original
    model. Histories are aggregated once and bucketed by uid, and each batch reads only the buckets
    it needs. Decisions are append-only, so a repeat application does not overwrite an earlier one.
    """
    folder = resolve_output_folder(spark, output_dir)
    if find_current_version(folder / MODEL_FOLDER) is None:
        applicants = build_applicant_table(spark, data_dir, [TRAIN], run_date)
        fit_scorer(applicants, settings).save(folder / MODEL_FOLDER)
    scorer = Scorer.load(folder / MODEL_FOLDER)
    decision_log = BatchLog(folder / "decisions" / "table", _DECISION_SCHEMA)
    profile_tables = {}
    histories = load_cleaned_data(spark, data_dir, [TEST], run_date).histories
    for kind, profile_df in scorer.preparation.profiles(histories).items():
        profile_tables[kind] = KeyedTable(
            create_scratch_folder(spark), ["uid"], profile_df.schema
        )
        profile_tables[kind].upsert(profile_df, batch_id=0)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_profiles = {
            kind: table.read(only=batch_df) for kind, table in profile_tables.items()
        }
        flags_df = batch_df.withColumn("split", F.lit(TEST))
        decision_log.append(scorer.score_profiles(batch_profiles, flags_df), batch_id)

    applications_stream = read_stream(spark, data_dir, "test_flags", files_per_batch)
    catch_up_by_batch(applications_stream, "append", score_batch, folder / "decisions")
    return decision_log.read()
