"""Length-based blocking for the similarity self-join, since only lines of similar length can match.

Lines are partitioned by length into groups of bounded size, and each group is serialised into one compressed
payload. Each build (`host`) group is joined with its probe (`guest`) groups: itself and the preceding groups whose
lines are long enough to match. A tile combines a few groups from each side, so that a shuffled payload is reused
for several group pairs. Tiles are processed in passes to bound disk usage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bomlens.llm.arrays import binary_array, flatten_to_bytes, counts_to_offsets
from bomlens.llm.edit_bounds import max_match_length
from bomlens.llm.storage import store
from bomlens.tasks import map_groups

GROUP_PAYLOAD_SCHEMA = "group long, shortest long, longest long, lines long, pairs long, size long, offset long, parcel binary"
# Maximum number of build groups per tile, and of additional probe groups.
_GROUPS_PER_TILE = 6
_MIN_PROBE_GROUPS = 3
# Payloads are split into rows of this size because Spark buffers thousands of rows at a time.
_ROW_BYTES = 512

LinkFunction = Callable[[pa.Table, Iterator[pa.Table], Fraction], pa.Table]


def assign_length_groups(
    lines: DataFrame, weights: pa.Table, group_weight: int
) -> DataFrame:
    """Add a `group` id that increases with length. A `length` with a large `weight` is salted across several groups."""
    layout = lines.sparkSession.createDataFrame(
        pa.table(_compute_group_layout(weights, group_weight))
    )
    joined = lines.join(F.broadcast(layout), "length")
    return joined.select(
        *lines.columns,
        F.expr(f"(start + node % lots * lot) div {group_weight}").alias("group"),
    )


def find_last_candidate_groups(
    weights: pa.Table, group_weight: int, similarity: Fraction
) -> np.ndarray:
    """For each group from `assign_length_groups`, return the last group that could contain a similar line."""
    lengths, starts, num_salts, salt_weights = _compute_group_layout(
        weights, group_weight
    ).values()
    first_groups = starts // group_weight
    last_groups = (starts + (num_salts - 1) * salt_weights) // group_weight
    max_lengths = lengths[
        np.searchsorted(first_groups, np.arange(last_groups[-1] + 1), "right") - 1
    ]
    return last_groups[
        np.searchsorted(lengths, max_match_length(max_lengths, similarity), "right") - 1
    ]


def _compute_group_layout(
    weights: pa.Table, group_weight: int
) -> dict[str, np.ndarray]:
    length, weight = (
        weights.sort_by("length")[name].to_numpy() for name in ("length", "weight")
    )
    num_salts = weight * 8 // group_weight + 1
    return {
        "length": length,
        "start": counts_to_offsets(weight)[:-1],
        "lots": num_salts,
        "lot": weight // num_salts,
    }


def serialise_group(lines: pa.Table, num_pairs: int = 0) -> pa.Table:
    """Serialise one group's lines into `GROUP_PAYLOAD_SCHEMA` rows. `num_pairs` estimates its build-side cost."""
    sink = pa.BufferOutputStream()
    lengths = lines["length"].to_numpy()
    content = lines.drop_columns("group")
    with pa.ipc.new_stream(
        sink, content.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(
            content.sort_by([("length", "ascending"), ("node", "ascending")])
        )
    payload = sink.getvalue().to_pybytes()
    group_stats = {
        "group": lines["group"][0].as_py(),
        "shortest": lengths.min(),
        "longest": lengths.max(),
    }
    metadata = pa.Table.from_pylist(
        [{**group_stats, "lines": len(lines), "pairs": num_pairs, "size": len(payload)}]
    )
    offsets = np.arange(0, len(payload), _ROW_BYTES)
    rows = metadata.take(np.zeros_like(offsets)).append_column(
        "offset", pa.array(offsets)
    )
    return rows.append_column(
        "parcel", binary_array(payload, np.append(offsets, len(payload)))
    )


@dataclass(frozen=True)
class GroupJoin:
    """A tiled self-join over length groups.

    `link` receives a tile's build lines and an iterator over its probe groups, from last to first, and returns
    links from `node` to `parent`. Each table has a single chunk. A line's `place` is its position in the tile by
    ascending length, so build lines come last. Each pass shuffles about `turn_bytes`. A tile in which a build group
    has more than `task_pairs` candidate pairs is split across several tasks, each with a subset of the probe lines.
    """

    link: LinkFunction
    similarity: Fraction
    turn_bytes: int
    task_pairs: int = 1

    def links(self, payloads: DataFrame) -> DataFrame:
        """Join all candidate group pairs and return their links. `payloads` must be materialised and non-empty."""
        spark = payloads.sparkSession
        groups = sorted(
            payloads.filter(F.col("offset") == 0).drop("offset", "parcel").collect()
        )
        link = partial(_link_tile, self.link, self.similarity)

        def link_tile(tile: pa.Table) -> pa.Table:
            return link(tile)

        def run_pass(tiles: Sequence[list[dict]]) -> DataFrame:
            records = [
                {"tile": tile_id, **assignment}
                for tile_id, tile in enumerate(tiles)
                for assignment in tile
            ]
            assignments = spark.createDataFrame(
                pa.Table.from_pylist(records)
            ).withColumn("tile", F.col("tile").cast("int"))
            group_ids = [assignment["group"] for assignment in records]
            pass_payloads = payloads.select("group", "offset", "parcel").filter(
                F.col("group").between(min(group_ids), max(group_ids))
            )
            tile_lookup = F.broadcast(
                assignments.drop("shortest", "longest", "pairs", "size")
            )
            tiled_payloads = pass_payloads.join(tile_lookup, "group").repartitionById(
                len(tiles), "tile"
            )
            return store(
                map_groups(
                    tiled_payloads, ["tile"], link_tile, "node long, parent long"
                ),
                "tile-links",
            )

        passes = self._turns(self._tiles(groups, spark.sparkContext.defaultParallelism))
        return reduce(lambda acc, df: acc.union(df), map(run_pass, passes))

    def _tiles(self, groups: Sequence[Row], num_cores: int) -> Iterator[list[dict]]:
        """Yield each tile's group assignments. Tiles are smaller when there are few groups, to keep all cores busy."""
        max_match_lengths = max_match_length(
            np.array([group.longest for group in groups]), self.similarity
        )
        build_size = min(max(len(groups) // (2 * num_cores), 1), _GROUPS_PER_TILE)
        probe_size = -(-build_size // _MIN_PROBE_GROUPS) * _MIN_PROBE_GROUPS
        for start in range(0, len(groups), build_size):
            build_groups = groups[start : start + build_size]
            candidates = groups[
                np.searchsorted(max_match_lengths, build_groups[0].shortest) : start
            ][::-1]
            probe_batches = [
                build_groups + candidates[:probe_size],
                *(
                    candidates[i : i + probe_size]
                    for i in range(probe_size, len(candidates), probe_size)
                ),
            ]
            num_splits = min(
                max(group.pairs for group in build_groups)
                // (len(probe_batches) * self.task_pairs)
                + 1,
                num_cores,
            )
            for probe_groups in probe_batches:
                assignments = [
                    {
                        **group.asDict(),
                        "host": group in build_groups,
                        "guest": group in probe_groups,
                    }
                    for group in {*build_groups, *probe_groups}
                ]
                for split_idx in range(num_splits):
                    yield [
                        {**assignment, "part": split_idx, "parts": num_splits}
                        for assignment in assignments
                    ]

    def _turns(self, tiles: Iterator[list[dict]]) -> Iterator[list[list[dict]]]:
        pass_tiles, pass_bytes = [], 0
        for tile in tiles:
            tile_bytes = sum(assignment["size"] for assignment in tile)
            if pass_tiles and pass_bytes + tile_bytes > self.turn_bytes:
                yield pass_tiles
                pass_tiles, pass_bytes = [], 0
            pass_tiles.append(tile)
            pass_bytes += tile_bytes
        yield pass_tiles


def _link_tile(link: LinkFunction, similarity: Fraction, tile: pa.Table) -> pa.Table:
    """Return the links for one tile. The build side stays in memory; probe groups are deserialised one at a time."""
    assignments = tile.filter(tile["offset"].to_numpy() == 0).sort_by("group")
    assignments = assignments.append_column(
        "place", pa.array(counts_to_offsets(assignments["lines"].to_numpy())[:-1])
    ).to_pylist()
    build_lines = pa.concat_tables(
        _deserialise_group(tile, assignment)
        for assignment in assignments
        if assignment["host"]
    ).combine_chunks()

    def iter_probe_groups() -> Iterator[pa.Table]:
        for assignment in (
            assignment for assignment in reversed(assignments) if assignment["guest"]
        ):
            start = assignment["place"] - build_lines["place"][0].as_py()
            lines = (
                build_lines.slice(start, assignment["lines"])
                if assignment["host"]
                else _deserialise_group(tile, assignment)
            )
            if (
                in_split := lines["node"].to_numpy() % assignment["parts"]
                == assignment["part"]
            ).any():
                yield (
                    lines if in_split.all() else lines.filter(in_split)
                ).combine_chunks()

    pa.default_memory_pool().release_unused()
    return link(build_lines, iter_probe_groups(), similarity)


def _deserialise_group(tile: pa.Table, assignment: dict) -> pa.Table:
    rows = (
        tile.select(["offset", "parcel"])
        .filter(tile["group"].to_numpy() == assignment["group"])
        .sort_by("offset")
    )
    lines = pa.ipc.open_stream(
        pa.py_buffer(flatten_to_bytes(rows["parcel"].combine_chunks())[0])
    ).read_all()
    return lines.append_column(
        "place", pa.array(assignment["place"] + np.arange(len(lines)))
    )
