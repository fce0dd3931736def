"""Tests for working tables, journals, history storage and report folders."""

from __future__ import annotations

from itertools import product
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bomlens.errors import InputError
from bomlens.schemas import DOUBLE, FLAG, LONG, TEXT, schema_of
from bomlens.sources.filesystem import exists
from bomlens.sources.history import ABSORB_ALL, ABSORB_NOVEL, History, save_snapshot
from bomlens.sources.journal import Journal
from bomlens.sources.sinks import ReportFolder
from bomlens.sources.tables import read_table
from bomlens.tasks import run_concurrently
from bomlens.workspace import materialize, releasing_working_tables, get_shared_folder
from tests.brute_force import to_multiset
from tests.builders import make_bom_rows, make_df, make_clean_lines
from tests.worked_example import DELIVERY_ROWS, HISTORY_ROWS

ID_SCHEMA = schema_of(id=LONG)


def test_working_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_context_manager_releases_only_its_own_working_tables(spark):
    outer_df = materialize(spark.range(3), "test")
    with releasing_working_tables():
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df, "test"))
        files = inner_df.inputFiles()
        assert inner_df.count() == 3
    assert not any(exists(spark, file) for file in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_read_table_widens_integers_to_declared_type(spark, tmp_path):
    pq.write_table(
        pa.table({"extra": ["x"], "id": pa.array([7], pa.int32())}),
        tmp_path / "t.parquet",
    )
    df = read_table(spark, str(tmp_path / "t.parquet"), ID_SCHEMA)
    assert (df.schema, to_multiset(df)) == (ID_SCHEMA, {(7,): 1})


def test_journal_append_is_idempotent_and_preserves_order(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), ID_SCHEMA)
    assert journal.read().count() == journal.latest().count() == 0
    for name, start in [("z", 1), ("a", 2), ("z", 9), ("m", 3)]:
        journal.append(name, spark.range(start, start + 1))
    assert journal.names() == ["z", "a", "m"]
    assert to_multiset(journal.read()) == to_multiset([(1,), (2,), (3,)])
    assert to_multiset(journal.read(before="a")) == {(1,): 1}
    assert to_multiset(journal.latest(before="m")) == {(2,): 1}
    with pytest.raises(InputError, match="may only hold"):
        journal.append("../outside", spark.range(1))


def test_uncommitted_part_is_ignored_and_can_be_rewritten(spark, tmp_path):
    uncommitted_dir = tmp_path / "00000000-first-0123abcd"
    uncommitted_dir.mkdir()
    pq.write_table(pa.table({"id": [99]}), uncommitted_dir / "part-0.parquet")
    journal = Journal(spark, str(tmp_path), ID_SCHEMA)
    assert "first" not in journal
    journal.append("first", spark.range(1))
    assert to_multiset(journal.read()) == {(0,): 1}


@pytest.mark.parametrize(
    ("policy", "lines", "files"), [(ABSORB_NOVEL, 9, 4), (ABSORB_ALL, 11, 5)]
)
def test_history_merge_is_idempotent(spark, tmp_path, policy, lines, files):
    history = History(spark, str(tmp_path))
    history.absorb("start", make_clean_lines(spark, HISTORY_ROWS))
    for _ in range(2):
        history.absorb("spring", make_clean_lines(spark, DELIVERY_ROWS), policy)
    lines_per_file = to_multiset(history.read().select("source_file"))
    assert (lines_per_file.total(), len(lines_per_file)) == (lines, files)


def test_snapshot_round_trips_and_does_not_overwrite_history(spark, tmp_path):
    lines_df = make_clean_lines(
        spark, make_bom_rows(1, "A.xlsx", [("km10g01", "n/a ", ""), ("/", " ", "NULL")])
    )
    save_snapshot(lines_df, str(tmp_path))
    assert to_multiset(History(spark, str(tmp_path)).read()) == to_multiset(lines_df)
    with pytest.raises(InputError, match="needs a new place"):
        save_snapshot(lines_df, str(tmp_path))


def test_csv_preserves_strings_and_overwrites_previous_output(spark, tmp_path):
    # Generate strings from the characters that CSV readers may treat specially.
    chars = ["", ",", '"', "\\", "\n", "\r", " ", "\t", "#", "a", "\ufeff"]
    texts = ["".join(combo) for combo in product(chars, repeat=3)] + [
        "N/A",
        "007",
        "null",
        "Tür😀",
        "x" * 70_000,
    ]
    rows = [(text, 1e-5, None, text) for text in texts] + [(None, None, True, None)]
    reports = ReportFolder(spark, str(tmp_path), "csv")
    reports.write("report", spark.range(5))
    df = make_df(spark, rows, schema_of(first=TEXT, score=DOUBLE, flag=FLAG, last=TEXT))
    assert to_multiset(reports.write("report", df)) == to_multiset(rows)

    pandas_dfs = [
        pd.read_csv(file, dtype=str, keep_default_na=False)
        for file in (tmp_path / "report").glob("*.csv")
    ]
    assert sorted(pd.concat(pandas_dfs)["last"]) == sorted([*texts, ""])


def test_write_does_not_overwrite_non_report_folder(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "lines"))
    with pytest.raises(InputError, match="won't be replaced"):
        ReportFolder(spark, str(tmp_path)).write("lines", spark.range(1))
    assert len(pd.read_parquet(tmp_path / "lines")) == 3


def test_write_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="not a valid table name"):
        ReportFolder(spark, str(tmp_path)).write("..", spark.range(1))
