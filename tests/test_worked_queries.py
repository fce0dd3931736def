"""Check query results on 32 synthetic BOMs against hand-computed rows.

Across all 32 files, a pair found in one file has a support of 0.03125 and is rare; a pair found in two is not.
In the 28-file history, a pair found in one file is not rare, and two files just meet the minimum support for a rule.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from bomlens.queries.registry import all_queries
from tests.brute_force import to_multiset
from tests.builders import (
    DELIVERY,
    HEADERS,
    make_basket_rows,
    make_bom_rows,
    write_dataset,
)

DUE = datetime(2024, 1, 1)
LATE = datetime(2024, 1, 2)
FILLER_FILES = [f"F{i}" for i in range(25)]
H1 = [
    ("KM1G01/A", " steel ", "Arm"),
    ("KM1G02", "STEEL", "Again"),
    ("KM2", "alu", "Panel"),
    ("KM9", "zinc", "Screw"),
]
TABLES = {
    "bom_lines": [
        *(
            row
            for member_id, name in enumerate(FILLER_FILES, 100)
            for row in make_bom_rows(member_id, name, [("KM9", "zinc")])
        ),
        *make_bom_rows(1, "H1", [*H1, ("KM3", "tin", None), (None, None, "No keys")]),
        *make_bom_rows(
            2, "H2", [("KM1", "steel"), ("KM2", "alu"), ("a_1", "x"), ("KM7", None)]
        ),
        *make_bom_rows(3, "H3", [("KM1", "alu"), ("km1g01", "steel")], 2),
        *make_bom_rows(
            4, "H2", [("KM1", "steel"), ("KM2", "cu_zn"), ("a_1", "x")], 5, DELIVERY
        ),
        *make_bom_rows(
            5,
            "N1",
            [("KM1", "alu"), ("KM1", "alu"), ("KM4", "steel"), ("KM9", "zinc")],
            5,
            DELIVERY,
        ),
        *make_bom_rows(
            6, "N2", [("KM2", "alu"), ("KM2", "steel"), ("KM1", "steel")], 5, DELIVERY
        ),
        *make_bom_rows(7, "N3", [("KM5", " ")], 5, DELIVERY),
        *make_bom_rows(8, "N4", [("KM1", "st-eel")], 5, DELIVERY),
    ],
    "bom_members": [
        (1, 0, "old.zip", "a/H1.xlsx", None, HEADERS),
        (2, 0, "old.zip", "H2.xlsx", None, HEADERS[:2]),
        (4, 5, "new.zip", "H2.xlsx", None, HEADERS[:2] * 2),
        (20, 5, "new.zip", "a/", None, None),
        (21, 5, "new.zip", "~$H2.xlsx", None, None),
        (22, 5, "new.zip", "B.xlsx", None, ["Component ", None, "kmfg material"]),
        (23, 5, "new.zip", "E.xlsx", None, HEADERS),
    ],
    "bom_outcomes": [
        (1, DUE, DUE, ["KM1"]),
        (3, DUE, DUE, []),
        (4, DUE, LATE, ["km2g01", " a_1/A", None, "see mail"]),
        (5, DUE, None, ["KM4", "KM4"]),
        (6, DUE, LATE, None),
    ],
    "critical_list": [(" km2 ",), ("KM2",), ("KM4G01",), (None,), ("unused",)],
    "deliveries": [(0, datetime(2023, 1, 1, 23, 59)), (5, datetime(2023, 9, 1))],
    "lineitem": [(1, 7, 1), (1, 7, 1), (1, 7, 2), (2, 7, 1), (3, 8, None), (4, 8, 1)],
}

SINGLE_FILE_SUPPORT = 0.03125
NEW_PAIRS = [
    ("KM1", "ST-EEL"),
    ("KM2", "CU_ZN"),
    ("KM2", "STEEL"),
    ("KM4", "STEEL"),
    ("KM5", ""),
]
WHOLE_TOKEN_STATUSES = [
    *(
        (*pair, "Not Rare")
        for pair in [("KM1", "ALU"), ("KM1", "STEEL"), ("KM2", "ALU"), ("KM9", "ZINC")]
    ),
    *(
        (*pair, "New")
        for pair in [("KM1", "ST-EEL"), ("KM2", "STEEL"), ("KM4", "STEEL")]
    ),
    ("KM1G01", "STEEL", "Rare"),
]
EXPECTED = {
    "closed_itemsets": [
        ("KM9__ZINC", 1, 26, 26 / 28, True),
        ("KM1__STEEL | KM2__ALU", 2, 2, 2 / 28, True),
    ],
    "association_rules": [
        ("KM1__STEEL", "KM2__ALU", 2, 2 / 28, 1.0, 14.0),
        ("KM2__ALU", "KM1__STEEL", 2, 2 / 28, 1.0, 14.0),
    ],
    "short_pair_rules": [
        ("KM1", "ALU", 2 / 28, 1.0, 14.0),
        ("KM2", "STEEL", 2 / 28, 1.0, 14.0),
    ],
    "rule_violations": [("H2", "KM1", "STEEL", "KM2", "ALU", 1.0, "CU_ZN")],
    "rule_drift": [
        ("KM1", "STEEL", "KM2", "ALU", 1.0, 2, 1, 0.5, "holds"),
        ("KM2", "ALU", "KM1", "STEEL", 1.0, 1, 1, 1.0, "holds"),
    ],
    "rule_model_suggestions": [("H2", "KM2", "ALU", 1, 1.0)],
    "rare_combinations": [
        ("KM1", "ALU", "KM9", "ZINC", 1, SINGLE_FILE_SUPPORT, 32 / 54, True),
        ("KM1", "STEEL", "KM9", "ZINC", 1, SINGLE_FILE_SUPPORT, 32 / 81, False),
        ("KM2", "ALU", "KM9", "ZINC", 1, SINGLE_FILE_SUPPORT, 32 / 81, False),
    ],
    "run_summary": [
        *zip(
            ["history_lines", "incoming_lines", "combined_lines", "files", "pairs"],
            [34, 12, 46, 32, 11],
        ),
        *zip(
            ["critical_ids", "top_components", "top_materials", "top_files"],
            [3, 1, 1, 4],
        ),
        *zip(["pruned_lines", "pruned_items", "rules"], [2, 1, 0]),
    ],
    "screen_members": [
        (1, 0, "H1.xlsx", "accepted", True, 4),
        (2, 0, "H2.xlsx", "accepted", False, 3),
        (4, 5, "H2.xlsx", "accepted", False, 3),
        (20, 5, "", "ignored", False, 0),
        (21, 5, "~$H2.xlsx", "unreadable", False, 0),
        (22, 5, "B.xlsx", "missing_columns", False, 0),
        (23, 5, "E.xlsx", "no_lines", True, 0),
    ],
    "header_census": [
        ("Component", 4, 0, None),
        ("Component ", 1, 1, "Component"),
        ("kmfg material", 5, 1, None),
        ("Description / TITLE", 2, 0, None),
    ],
    "dropped_lines_audit": [
        *((0, name, 1, 0, 0, 0, 1, 0, 0) for name in FILLER_FILES),
        (0, "H1", 6, 1, 0, 1, 4, 0, 1),
        (0, "H2", 4, 0, 1, 0, 3, 0, 0),
        (2, "H3", 2, 0, 0, 0, 2, 0, 0),
        (5, "H2", 3, 0, 0, 0, 3, 0, 0),
        (5, "N1", 4, 0, 0, 0, 4, 0, 1),
        (5, "N2", 3, 0, 0, 0, 3, 0, 0),
        (5, "N3", 1, 0, 0, 0, 1, 1, 0),
        (5, "N4", 1, 0, 0, 0, 1, 0, 0),
    ],
    "component_spellings": [
        ("A_1", 2, 1, "a_1", None),
        ("KM1", 9, 3, "KM1", None),
        ("KM1G01", 1, 1, "km1g01", "KM1"),
        ("KM2", 5, 1, "KM2", None),
        ("KM4", 1, 1, "KM4", None),
        ("KM5", 1, 1, "KM5", None),
        ("KM9", 27, 1, "KM9", None),
    ],
    "file_name_collisions": [("H2", 2, 2, 2, True)],
    "resent_file_changes": [
        ("H2", "KM2", "CU_ZN", "added", True),
        ("H2", "KM2", "ALU", "removed", True),
    ],
    "decode_item_tokens": [
        *((*parts, "__".join(parts), *parts, True) for parts in WHOLE_TOKEN_STATUSES),
        ("A_1", "X", "Rare", "A_1__X__Rare", None, "X", "Rare", False),
        ("KM2", "CU_ZN", "New", "KM2__CU_ZN__New", "KM2", None, None, False),
        ("KM5", "", "New", "KM5____New", "KM5", None, None, False),
    ],
    "line_review_queue": [
        (4, 3, "H2", "KM2", "CU_ZN", "", SINGLE_FILE_SUPPORT, "New", "Critical"),
        (4, 4, "H2", "A_1", "X", "", SINGLE_FILE_SUPPORT, "Rare", "Safe"),
        (5, 4, "N1", "KM4", "STEEL", "", SINGLE_FILE_SUPPORT, "New", "Safe"),
        (6, 2, "N2", "KM2", "ALU", "", 0.09375, "Not Rare", "Critical"),
        (6, 3, "N2", "KM2", "STEEL", "", SINGLE_FILE_SUPPORT, "New", "Critical"),
        (7, 2, "N3", "KM5", "", "", SINGLE_FILE_SUPPORT, "New", "Safe"),
        (8, 2, "N4", "KM1", "ST-EEL", "", SINGLE_FILE_SUPPORT, "New", "Safe"),
    ],
    "delivery_file_scorecard": [
        ("H2", 3, 1, 1, 1, 1, 2 / 3, 1),
        ("N2", 3, 1, 0, 2, 1, 1 / 3, 2),
        ("N1", 3, 1, 0, 0, 0, 1 / 3, 3),
        ("N3", 1, 1, 0, 0, 0, 1.0, 4),
        ("N4", 1, 1, 0, 0, 0, 1.0, 5),
    ],
    "new_pair_causes": [
        ("KM1", "ST-EEL", "new_material", 1, "STEEL", 2),
        ("KM2", "CU_ZN", "new_material", 1, "ALU", 2),
        ("KM2", "STEEL", "new_combination", 1, "ALU", 2),
        ("KM4", "STEEL", "new_component", 1, None, None),
        ("KM5", "", "both_new", 1, None, None),
    ],
    "misspelled_new_pairs": [("KM1", "ST-EEL", 1, "KM1", "STEEL", 2)],
    "material_substitutions": [
        ("ALU", "CU_ZN", 1, 1, 1),
        ("ALU", "STEEL", 1, 1, 1),
        ("STEEL", "ST-EEL", 1, 0, 1),
    ],
    "critical_exposure": [
        ("KM2", 2, 2, 3, 2, 0, None),
        ("KM4G01", 0, 0, 0, 0, 0, "KM4"),
        ("UNUSED", 0, 0, 0, 0, 0, None),
    ],
    "critical_list_candidates": [
        ("A_1", 1, 1, 1, 1.0, 1),
        ("KM4", 1, 1, 0, 1.0, 2),
        ("KM1", 4, 1, 0, 0.25, 3),
    ],
    "warning_backtest": [
        (2, "New", "Safe", 2, 0, 0.0, None),
        (5, "New", "Critical", 1, 1, 1.0, 1 / 3),
        (5, "New", "Safe", 1, 1, 1.0, 1 / 3),
        (5, "Rare", "Safe", 1, 1, 1.0, 1 / 3),
        (5, "Not Rare", "Safe", 3, 0, 0.0, 0.0),
    ],
    "closest_known_bom": [
        ("H2", 3, "H2", 2, 0.5),
        ("N2", 3, "H1", 2, 0.5),
        ("N1", 3, None, None, None),
        ("N3", 1, None, None, None),
        ("N4", 1, None, None, None),
    ],
    "component_material_profile": [
        ("A_1", 1, SINGLE_FILE_SUPPORT, "Rare", 1, "X", 1.0),
        ("KM1", 6, 0.1875, "Not Rare", 3, "STEEL", 0.5),
        ("KM1G01", 1, SINGLE_FILE_SUPPORT, "Rare", 1, "STEEL", 1.0),
        ("KM2", 3, 0.09375, "Not Rare", 3, "ALU", 1.0),
        ("KM4", 1, SINGLE_FILE_SUPPORT, "New", 1, "STEEL", 1.0),
        ("KM5", 1, SINGLE_FILE_SUPPORT, "New", 1, "", 1.0),
        ("KM9", 27, 0.84375, "Not Rare", 1, "ZINC", 1.0),
    ],
    "material_rarity": [
        ("", 1, 1, SINGLE_FILE_SUPPORT, "New", 1, 0),
        ("ALU", 5, 2, 0.15625, "Not Rare", 2, 1),
        ("CU_ZN", 1, 1, SINGLE_FILE_SUPPORT, "New", 1, 1),
        ("ST-EEL", 1, 1, SINGLE_FILE_SUPPORT, "New", 1, 0),
        ("STEEL", 5, 3, 0.15625, "Not Rare", 4, 1),
        ("X", 1, 1, SINGLE_FILE_SUPPORT, "Rare", 1, 0),
        ("ZINC", 27, 1, 0.84375, "Not Rare", 1, 0),
    ],
    "metrics_by_path": [
        ("A_1", "X", 2, 2, 0.66667, 1.0, 1.66667, "Not Rare"),
        ("KM1", "STEEL", 3, 3, 1.0, 1.0, 2.0, "Not Rare"),
        ("KM2", "ALU", 2, 3, 0.66667, 0.66667, 1.33333, "Not Rare"),
        ("KM2", "CU_ZN", 1, 3, 0.33333, 0.33333, 0.66667, "Not Rare"),
        ("KM9", "ZINC", 1, 1, 0.33333, 1.0, 1.33333, "Not Rare"),
    ],
    "purchase_pair_metrics": [
        (7, 1, 2, 2, 0.66667, 1.0, 1.66667),
        (7, 2, 1, 2, 0.33333, 0.5, 0.83333),
        (8, 1, 1, 1, 0.33333, 1.0, 1.33333),
    ],
    "status_shift": [
        ("A_1", "X", 1, 1, 0.03571, SINGLE_FILE_SUPPORT, "became_rare"),
        ("KM1", "ALU", 1, 2, 0.03571, 0.0625, "none"),
        ("KM1", "STEEL", 2, 3, 0.07143, 0.09375, "none"),
        ("KM1G01", "STEEL", 1, 1, 0.03571, SINGLE_FILE_SUPPORT, "became_rare"),
        ("KM2", "ALU", 2, 3, 0.07143, 0.09375, "none"),
        ("KM9", "ZINC", 26, 27, 0.92857, 0.84375, "none"),
    ],
    "threshold_sweep": [
        *(
            (step, threshold, 0, 0, 0, 0)
            for step, threshold in enumerate([0.0001, 0.001, 0.005, 0.01], 1)
        ),
        (5, 0.035, 2, 1, 1, 1),
        (6, 0.07, 3, 2, 3, 2),
        (7, 0.1, 5, 4, 6, 3),
    ],
    "delivery_novelty_trend": [
        (0, date(2023, 1, 1), 32, 27, 4, 27, 4, 4, 4, 27, 4),
        (2, None, 2, 1, 2, 1, 2, 1, 0, 28, 6),
        (5, date(2023, 9, 1), 12, 5, 10, 4, 5, 2, 3, 32, 11),
    ],
    "pair_lifecycle": [
        *(
            (*pair, 0, 5, 2, 1, 0)
            for pair in [
                ("A_1", "X"),
                ("KM1", "STEEL"),
                ("KM2", "ALU"),
                ("KM9", "ZINC"),
            ]
        ),
        *((*pair, 5, 5, 1, 0, 0) for pair in NEW_PAIRS),
        ("KM1", "ALU", 2, 5, 2, 0, 0),
        ("KM1G01", "STEEL", 2, 2, 1, 0, 1),
    ],
    "absorb_policy_gap": [
        *(
            (*pair, 1, 1, SINGLE_FILE_SUPPORT, SINGLE_FILE_SUPPORT, False)
            for pair in [*NEW_PAIRS, ("A_1", "X"), ("KM1G01", "STEEL")]
        ),
        ("KM1", "ALU", 2, 1, 0.0625, SINGLE_FILE_SUPPORT, True),
        ("KM1", "STEEL", 3, 2, 0.09375, 0.0625, False),
        ("KM2", "ALU", 3, 2, 0.09375, 0.0625, False),
        ("KM9", "ZINC", 27, 26, 0.84375, 0.8125, False),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield their futures, keyed by query name."""
    data_dir = write_dataset(tmp_path_factory.mktemp("worked"), **TABLES)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [
        item.callspec.params["name"]
        for item in selected_tests
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).collect(), all_queries()[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXPECTED[name])


def test_different_digit_groupings_are_not_flagged_as_misspellings(spark, tmp_path):
    known_pairs = [("KM1", "sheet 1-25"), ("BX-1-23", "tin")]
    new_pairs = [("KM1", "sheet 12-5"), ("KM1", "sheet 125"), ("KM1", "sheet1 - 25")]
    new_pairs += [("BX-12-3", "tin"), ("BX 1_23", "tin")]
    data_dir = write_dataset(
        tmp_path,
        bom_lines=make_bom_rows(1, "H", known_pairs)
        + make_bom_rows(2, "N", new_pairs, 1, DELIVERY),
    )
    assert to_multiset(
        all_queries()["misspelled_new_pairs"](spark, data_dir)
    ) == to_multiset(
        [
            ("KM1", "SHEET1 - 25", 1, "KM1", "SHEET 1-25", 1),
            ("BX 1_23", "TIN", 1, "BX-1-23", "TIN", 1),
        ]
    )


def test_rule_drift_reports_broken_and_untested_rules(spark, tmp_path):
    lines = make_basket_rows(["AB", "AB"]) + make_basket_rows(
        ["A"], start=2, side=DELIVERY
    )
    assert to_multiset(
        all_queries()["rule_drift"](spark, write_dataset(tmp_path, bom_lines=lines))
    ) == to_multiset(
        [
            ("A", "M", "B", "M", 1.0, 1, 0, 0.0, "broken"),
            ("B", "M", "A", "M", 1.0, 0, 0, None, "untested"),
        ]
    )
