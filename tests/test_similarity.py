"""Tests for the closest known BOM search against brute-force Jaccard similarity."""

from __future__ import annotations

import random

import pytest

from bomlens.operators import similarity
from tests.brute_force import to_multiset
from tests.builders import DELIVERY, HISTORY, make_bom_rows, make_clean_lines


@pytest.mark.parametrize("least", [0.1, 1 / 3, 0.5, 0.8, 1.0])
def test_tiled_search_matches_brute_force(spark, monkeypatch, least):
    monkeypatch.setattr(similarity, "_GROUP_MEMBERS", 2000)
    rng = random.Random(2)
    designs = [
        rng.sample(range(150), size) for size in (1, 2, 3, 4, 6, 9, 15, 30, 60, 100) * 2
    ]

    def make_variant() -> set[int]:
        design = rng.choice(designs)
        keep_probability = rng.choice([0.5, 0.7, 0.9, 1])
        extra_parts = rng.sample(range(400), rng.randint(0, len(design) // 3 + 1))
        return {part for part in design if rng.random() < keep_probability}.union(
            extra_parts
        ) or {0}

    known, incoming = (
        {f"{i}.xlsx": make_variant() for i in range(count)} for count in (250, 200)
    )
    raw_rows, expected = [], []
    for side, boms in ((HISTORY, known), (DELIVERY, incoming)):
        for name, parts in boms.items():
            raw_rows += make_bom_rows(
                len(raw_rows),
                name,
                [(f"KM{part}", "STEEL") for part in parts],
                side=side,
            )
    for name, incoming_parts in incoming.items():
        neg_jaccard, closest = min(
            (
                -len(incoming_parts & known_parts) / len(incoming_parts | known_parts),
                file,
            )
            for file, known_parts in known.items()
        )
        match = (
            (closest, len(incoming_parts & known[closest]), -neg_jaccard)
            if -neg_jaccard >= least
            else (None, None, None)
        )
        expected.append((name, len(incoming_parts), *match))
    assert to_multiset(
        similarity.find_closest_known_boms(make_clean_lines(spark, raw_rows), least)
    ) == to_multiset(expected)
