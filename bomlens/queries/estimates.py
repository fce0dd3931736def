"""Approximate queries over sketches, and predictions from models trained on the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.functions.labels import is_incoming
from bomlens.models.demand import backtest_demand
from bomlens.models.material import MaterialModel
from bomlens.models.risk import score_delivery
from bomlens.models.suggestions import RuleModel
from bomlens.operators import prune, sketches
from bomlens.operators.clean import clean_columns, clean_lines, split_sides
from bomlens.queries.dataset import Dataset
from bomlens.schemas import PAIR_KEYS
from bomlens.sources.sinks import ReportFolder
from bomlens.workspace import new_app_temp_path


def approx_pair_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distinct-file sketch per pair and delivery, and estimate metrics from the sketches alone."""
    summaries = ReportFolder(spark, new_app_temp_path(spark, "summaries"))
    file_sketches = summaries.write(
        "file_sketches", sketches.sketch_files(Dataset(spark, data_dir).lines())
    )
    return sketches.estimate_pair_metrics(file_sketches)


def approx_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality growth of components, materials, pairs and files per delivery."""
    return sketches.estimate_key_growth(Dataset(spark, data_dir).lines())


def approx_pruning_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the line-count cutoffs at several quantiles to help size a mining run."""
    return prune.estimate_cuts(
        prune.count_value_frequencies(Dataset(spark, data_dir).lines())
    )


def approx_new_pair_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of known pairs, and detect the delivery's new pairs using only the filter."""
    history, delivery = split_sides(Dataset(spark, data_dir).lines())
    summaries = ReportFolder(spark, new_app_temp_path(spark, "summaries"))
    bloom_filter = summaries.write(
        "known_pairs", sketches.build_pair_bloom_filter(history)
    )
    incoming_pairs = delivery.groupBy(*PAIR_KEYS).agg(
        F.count_distinct("source_file").alias("incoming_files")
    )
    return sketches.filter_definitely_new(incoming_pairs, bloom_filter)


def rule_model_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a rule model, then suggest pairs that may be missing from incoming BOMs."""
    history, delivery = Dataset(spark, data_dir).basket_lines()
    model_path = new_app_temp_path(spark, "rule-model")
    RuleModel.fit(history).save(model_path)
    return RuleModel.load(spark, model_path).suggest(delivery)


def predict_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming row's material from the history, and include the stated material, if any."""
    raw_lines = Dataset(spark, data_dir).table("bom_lines")
    incoming = raw_lines.filter(
        is_incoming() & F.col("component_raw").isNotNull()
    ).withColumns(clean_columns())
    stated_material = F.when(
        F.col("material_raw").isNotNull(), F.col("material")
    ).alias("stated_material")
    model = MaterialModel.fit(clean_lines(raw_lines.filter(~is_incoming())))
    predictions = model.predict(
        incoming.select(
            "file_seq", "row_seq", "component", "description", stated_material
        )
    )
    return predictions.drop("description")


def forecast_material_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many BOMs in a delivery need each material, and backtest on the latest delivery."""
    return backtest_demand(Dataset(spark, data_dir).lines())


def bom_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a supply risk score from 0 to 1 for each incoming BOM, with its contributing signals."""
    dataset = Dataset(spark, data_dir)
    return score_delivery(dataset.lines(), dataset.critical())
