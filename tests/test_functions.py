"""Test column expressions against their pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.functions.items import decode_item
from bomlens.functions.keys import WHITE_SPACE, extract_component_code, normalize_key
from bomlens.functions.labels import classify_rarity, round_metric
from bomlens.operators.baskets import min_count_for_share
from bomlens.operators.clean import clean_lines
from bomlens.schemas import LONG, RAW_LINES_SCHEMA, TEXT, schema_of
from tests import brute_force
from tests.builders import make_bom_rows, make_df


def evaluate(spark, expression, texts):
    df = make_df(spark, [(text,) for text in texts], schema_of(text=TEXT))
    return [row[0] for row in df.select(expression(F.col("text"))).collect()]


def test_extract_component_code(spark):
    cases = {
        "KM100G01/A": "KM100",
        "km100g01/a": "KM100G01",
        "abc/KM9": "KM9",
        "KM007-KM8": "KM007",
        "KM/12": "KM",
        "\t ab-7 /rev2": "AB-7",
        "/x": "",
        "   ": "",
        "KM１２x": "KM１２",
        "straße": "STRASSE",
        "\x1c\u00a0a\u200b\u3000": "A\u200b",
        None: None,
    }
    assert evaluate(spark, extract_component_code, cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*WHITE_SPACE, *"/kKM07٣~!ßǆŉi\x00\x7f\u200b😀", "KM"])
        ),
        min_size=40,
    )
)
def test_key_normalization_matches_python_reference(spark, token_lists):
    texts = ["".join(tokens) for tokens in token_lists]
    assert evaluate(spark, normalize_key, texts) == [
        brute_force.tidy(text) for text in texts
    ]
    assert evaluate(spark, extract_component_code, texts) == [
        brute_force.component(text) for text in texts
    ]


def test_metric_rounding_matches_numpy(spark):
    ratios = spark.range(1, 400).select(
        F.explode(F.sequence(F.lit(1), "id")).alias("part"), "id"
    )
    actual = ratios.select((F.col("part") / F.col("id")).alias("ratio")).withColumn(
        "r", round_metric(F.col("ratio"))
    )
    table = actual.toArrow()
    assert np.array_equal(table["r"].to_numpy(), np.round(table["ratio"].to_numpy(), 5))


def test_rarity_classification_uses_rounded_support(spark):
    counts_df = make_df(
        spark, [(7, 200), (6, 200), (40, 1143)], schema_of(part=LONG, whole=LONG)
    )
    labels = counts_df.select(
        classify_rarity(round_metric(F.col("part") / F.col("whole")))
    )
    assert [row[0] for row in labels.collect()] == ["Not Rare", "Rare", "Not Rare"]


@pytest.mark.parametrize(
    ("token", "with_status", "parts"),
    [
        ("A__X__Rare", True, ("A", "X", "Rare")),
        ("A_1__X__Rare", True, (None, "X", "Rare")),
        ("KM4__CU_ZN__New", True, ("KM4", None, None)),
        ("KM4__CU_ZN", False, ("KM4", "CU_ZN")),
        ("__", False, (None, "")),
    ],
)
def test_decode_item_returns_null_for_fields_with_ambiguous_underscores(
    spark, token, with_status, parts
):
    (decoded,) = evaluate(
        spark, lambda text: F.struct(*decode_item(text, with_status).values()), [token]
    )
    assert tuple(decoded) == parts


@pytest.mark.parametrize("share", [0.07, 0.035, 0.035 * 3, 0.8, 1.0])
def test_min_count_is_smallest_count_meeting_threshold(share):
    for total in range(1, 600):
        assert min_count_for_share(share, total) == next(
            n for n in range(1, total + 1) if n / total >= share
        )


def test_null_description_drops_line_only_when_required(spark):
    rows = make_bom_rows(
        1, "A", [("KM1", "x", None), ("KM2", "x", " ")]
    ) + make_bom_rows(2, "B", [("KM3", "x"), ("KM4", None)])
    raw_df = make_df(spark, rows, RAW_LINES_SCHEMA)
    assert dict(clean_lines(raw_df).select("component", "description").collect()) == {
        "KM2": " ",
        "KM3": "",
    }
    assert [
        row.component
        for row in clean_lines(raw_df, require_description=False).collect()
    ] == ["KM1", "KM2", "KM3"]


def test_clean_lines_reports_all_schema_errors(spark):
    raw_df = (
        make_df(spark, [], RAW_LINES_SCHEMA)
        .drop("material_raw")
        .withColumn("row_seq", F.lit("2"))
    )
    with pytest.raises(
        InputError,
        match="row_seq is string, not bigint; column material_raw is missing",
    ):
        clean_lines(raw_df)
