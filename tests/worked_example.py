"""Synthetic test data: three historical BOMs and a two-BOM delivery, small enough to compute every result by hand."""

from tests.builders import DELIVERY, make_bom_rows

HISTORY_ROWS = [
    *make_bom_rows(
        1,
        "H1.xlsx",
        [
            ("KM100G01/A", " steel ", "Bracket"),
            ("KM100G02", "STEEL", "Bracket v2"),
            ("x-KM200", "alu", "Panel"),
            ("KM300", "zinc", None),
        ],
    ),
    *make_bom_rows(
        2, "H2.xlsx", [("KM100", "steel"), ("KM200", "alu"), ("ab-7/rev2", "rubber")]
    ),
    *make_bom_rows(
        3,
        "H3.xlsx",
        [
            ("KM100", "alu", "Light"),
            ("km100g01/a", "steel", "Lower"),
            (None, "steel", "No code"),
        ],
    ),
]
DELIVERY_ROWS = [
    *make_bom_rows(
        1,
        "N1.xlsx",
        [("KM100", "steel", "Bracket new"), ("KM400", "cu_zn", "Bush")],
        1,
        DELIVERY,
    ),
    *make_bom_rows(2, "N2.xlsx", [("KM200", "alu", "Panel")], 1, DELIVERY),
]
