"""End-to-end pipeline from raw input files to a trained model and its evaluation report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import schemas
from creditloom.learning import presets
from creditloom.learning.boosting import Boosting
from creditloom.learning.scorer import MODEL_FOLDER, Scorer
from creditloom.learning.training_set import TrainingSet
from creditloom.operators.applicant_table import ApplicantTable
from creditloom.operators.encoding import TypeCensus
from creditloom.plans.ingest import accept_staged, stage_deliveries
from creditloom.plans.scoring import publish_decisions
from creditloom.settings import RUN_DATE, SPLITS, TEST, TRAIN
from creditloom.sources.deliveries import read_deliveries
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.versions import publish


def files_to_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    settings: Boosting = presets.MAIN,
) -> DataFrame:
    """Stage the input files, build and validate the applicant table, train, and report metrics.

    Writes `staged`, `rejected_enquiries` and `report` to the output folder, plus `model`, `scores`
    and `predictions` unless the validation set is missing a class. Each output is replaced
    atomically, so an interrupted job is safe to rerun.
    """
    folder = resolve_output_folder(spark, output_dir)
    staged = stage_deliveries(
        read_deliveries(spark, data_dir), folder / "staged", run_date
    )
    data = accept_staged(staged, folder / "rejected_enquiries")
    table = ApplicantTable.build(data, TypeCensus.take(data.histories), SPLITS)
    flag_columns = {TRAIN: schemas.FLAG.names, TEST: schemas.APPLICATION.names}
    table.check_filled(flag_columns).require()

    scorer, metrics = Scorer.fit(table, TrainingSet.of(table), settings)
    if scorer.threshold is not None:
        scorer.save(folder / MODEL_FOLDER)
        publish_decisions(scorer, table, folder)

    split_sizes = [
        F.lit(table.size(split)).cast("long").alias(f"n_{split}") for split in SPLITS
    ]
    n_features = F.lit(len(table.feature_names)).alias("n_features")
    return publish(metrics.select(*split_sizes, n_features, "*"), folder / "report")
