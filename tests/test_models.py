"""Tests that evaluate the models on a held-out delivery."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bomlens.models.demand import backtest_demand, forecast_demand
from bomlens.models.material import MaterialModel
from bomlens.models.risk import score_delivery
from bomlens.queries import estimates
from bomlens.queries.dataset import Dataset
from bomlens.schemas import LONG, TEXT, schema_of
from tests import brute_force
from tests.brute_force import to_multiset, select
from tests.builders import (
    DELIVERY,
    make_basket_rows,
    make_bom_rows,
    make_critical_ids,
    make_df,
    make_clean_lines,
)


def first_word(description: str | None) -> str:
    return (description or "").upper().split(" ")[0]


def most_common_material_by_key(samples) -> dict[str, str]:
    """Return the most common material per key in (key, material) samples, breaking ties alphabetically."""
    negated_counts = defaultdict(Counter)
    for key, material in samples:
        negated_counts[key][material] -= 1
    return {
        key: min(zip(counts.values(), counts))[1]
        for key, counts in negated_counts.items()
    }


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_material_model_is_as_accurate_as_lookup_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = select(
        data_dir,
        "SELECT component, material, description FROM lines WHERE NOT incoming",
    )
    by_component = most_common_material_by_key(line[:2] for line in history)
    by_word = most_common_material_by_key(
        sample[:2]
        for sample in {
            (first_word(text), material, code) for code, material, text in history
        }
    )
    delivery_rows = {
        (row["file_seq"], row["row_seq"]): row
        for row in brute_force.read_table_rows(data_dir, "bom_lines")
        if row["source_type"] == DELIVERY and row["component_raw"] is not None
    }
    predictions = estimates.predict_material(spark, data_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(delivery_rows)
    assert {row.predicted_material for row in predictions} <= {
        line[1] for line in history
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all(
        (row.stated_material is None)
        == (delivery_rows[row[:2]]["material_raw"] is None)
        for row in predictions
    )

    labeled = sorted(
        (row for row in predictions if row.stated_material is not None),
        key=lambda row: row.score,
    )
    is_correct = [row.predicted_material == row.stated_material for row in labeled]
    words = [first_word(delivery_rows[row[:2]]["description_raw"]) for row in labeled]
    baseline = [
        by_component.get(row.component, by_word.get(word))
        for row, word in zip(labeled, words)
    ]
    assert sum(is_correct) >= sum(
        prediction == row.stated_material for prediction, row in zip(baseline, labeled)
    ) - 0.01 * len(labeled)
    assert sum(is_correct[len(is_correct) // 2 :]) > sum(
        is_correct[: len(is_correct) // 2]
    )


def test_unseen_component_is_predicted_from_any_informative_word(spark):
    history = [(f"KM{n}", "rubber", f"Part{n} seal") for n in range(4)]
    history += [(f"KM1{n}", f"cut {n % 9}", "x") for n in range(20)]
    model = MaterialModel.fit(make_clean_lines(spark, make_bom_rows(1, "H", history)))
    input_rows = [("KM10G01", "seal"), ("NEW", "Outer door SEAL"), ("NEW", "")]
    input_df = make_df(spark, input_rows, schema_of(component=TEXT, description=TEXT))
    predictions = {row.description: row for row in model.predict(input_df).collect()}
    assert predictions["seal"].predicted_material == "CUT 0"
    assert predictions["Outer door SEAL"].predicted_material == "RUBBER"
    assert predictions["Outer door SEAL"].score > predictions[""].score > 0
    empty_model_predictions = MaterialModel.fit(make_clean_lines(spark, [])).predict(
        input_df
    )
    assert to_multiset(
        empty_model_predictions.select("predicted_material", "score")
    ) == {(None, None): 3}


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_forecast_outperforms_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    batch_sizes = dict(
        select(
            data_dir,
            "SELECT batch_seq, count(DISTINCT source_file) FROM lines GROUP BY ALL",
        )
    )
    file_counts = Counter(
        row[:2]
        for row in select(
            data_dir, "SELECT DISTINCT batch_seq, material, source_file FROM lines"
        )
    )
    *_, previous, latest = sorted(batch_sizes)
    expected = [
        (
            material,
            file_counts[latest, material],
            batch_sizes[latest]
            * file_counts[previous, material]
            / batch_sizes[previous],
        )
        for material in {material for batch, material in file_counts if batch < latest}
    ]
    forecasts = estimates.forecast_material_demand(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in forecasts) == to_multiset(expected)
    assert all(0 <= row.forecast_files <= batch_sizes[latest] for row in forecasts)
    forecast_error = sum(
        abs(row.forecast_files - row.actual_files) for row in forecasts
    )
    assert forecast_error < sum(
        abs(row.naive_files - row.actual_files) for row in forecasts
    )


def test_held_out_materials_do_not_leak_into_forecast(spark, odd_dir):
    lines = Dataset(spark, odd_dir).lines()
    modified_lines = lines.withColumn(
        "material", F.when(F.col("batch_seq") == 9, "ZINC").otherwise(F.col("material"))
    )
    assert to_multiset(
        backtest_demand(modified_lines).drop("actual_files")
    ) == to_multiset(backtest_demand(lines).drop("actual_files"))
    assert backtest_demand(lines.filter("batch_seq = 9")).isEmpty()
    assert backtest_demand(lines.filter("batch_seq = 99")).isEmpty()


def test_forecast_extrapolates_linear_trend(spark):
    trend_rows = [(batch, "TIN", 100 * batch) for batch in range(1, 7)]
    usage = make_df(
        spark, trend_rows, schema_of(batch_seq=LONG, material=TEXT, files=LONG)
    )
    (row,) = forecast_demand(usage, dict.fromkeys(range(1, 7), 1000), 1000).collect()
    assert row.forecast_files == pytest.approx(700, abs=15)


def test_anomalous_boms_score_highest_and_report_main_reason(spark):
    rng = random.Random(5)
    standard_parts = [f"S{i}" for i in range(30)]
    typical_baskets = [
        rng.sample(standard_parts, 12) + [f"ONCE{n}"] * rng.randrange(2)
        for n in range(120)
    ]
    delivery = make_basket_rows(typical_baskets[100:], start=100, side=DELIVERY)
    delivery += make_bom_rows(
        200, "swapped", [(code, "OTHER") for code in standard_parts[:12]], side=DELIVERY
    )
    delivery += make_bom_rows(
        201,
        "exposed",
        [(code, "M") for code in [*standard_parts[:9], "C1", "C2", "C3"]],
        side=DELIVERY,
    )
    lines = make_clean_lines(spark, make_basket_rows(typical_baskets[:100]) + delivery)
    critical_ids = make_critical_ids(spark, "C1", "C2", "C3", "S1")
    scores = sorted(
        score_delivery(lines, critical_ids).collect(), key=lambda row: -row.departure
    )
    assert [
        (row.source_file, row.main_reason, row.risk_score) for row in scores[:2]
    ] == [
        ("swapped", "substitution", 1.0),
        ("exposed", "criticality", 1.0),
    ]
    assert sum(row.risk_score for row in scores[2:]) / 20 < 0.6
    history_and_one_bom = lines.filter(
        "source_type <> 'To_be_Added' OR source_file = 'F100'"
    )
    assert score_delivery(history_and_one_bom, critical_ids).first() in scores


def test_typical_held_out_batch_has_median_risk_near_one_half(spark, medium_dir):
    history = (
        Dataset(spark, medium_dir).lines().filter(F.col("source_type") != DELIVERY)
    )
    is_last_batch = F.col("batch_seq") == history.agg(F.max("batch_seq")).first()[0]
    lines = history.withColumn(
        "source_type", F.when(is_last_batch, DELIVERY).otherwise(F.col("source_type"))
    )
    scores = score_delivery(lines, Dataset(spark, medium_dir).critical())
    assert scores.agg(F.median("risk_score")).first()[0] == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_every_incoming_bom_gets_one_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = estimates.bom_risk_score(spark, data_dir).collect()
    files = select(data_dir, "SELECT DISTINCT source_file FROM lines WHERE incoming")
    assert to_multiset((row.source_file,) for row in scores) == to_multiset(files)
    assert all(0 <= row.risk_score <= 1 for row in scores)
