"""Test archive and workbook loading against a reference reader and handwritten cell XML."""

from __future__ import annotations

import hashlib
import random
import zipfile
from collections import Counter

import pytest

from bomlens import schemas
from bomlens.errors import InputError
from bomlens.jobs import ingest
from bomlens.queries import loading
from bomlens.queries.dataset import Dataset
from bomlens.sources import files
from bomlens.sources.archives import read_archive_files, scan_archives
from bomlens.sources.critical import load_critical_items
from bomlens.sources.sinks import ReportFolder
from bomlens.sources.workbooks import read_bom_sheets, read_workbook_files
from bomlens.sources.xlsx import iter_first_sheet_rows
from tests import brute_force
from tests.brute_force import to_multiset, tidy
from tests.builders import (
    HEADERS,
    HISTORY,
    make_df,
    make_edge_case_archives,
    make_workbook,
    make_workbook_from_xml,
    make_zip,
)


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_parses_all_cell_types():
    shared_strings = (
        "<si><t>plain</t></si><si><t/></si>"
        '<si><r><rPr><b/></rPr><t xml:space="preserve">ri </t></r><r><t>ch</t></r><rPh><t>guide</t></rPh></si>'
    )
    rows = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c t="s"><v>2</v></c><c r="C2" t="s"><v>1</v></c>'
        '<c r="AB2" t="inlineStr"><is><t>a&amp;b</t></is></c></row>'
        "<row><c><v>40517.0</v></c><c><v>1.5E3</v></c><c><v>0.10000000000000001</v></c>"
        "<c><v>12345678901234567890</v></c></row>"
        '<row r="9"><c t="str"><f>A1</f><v>007</v></c><c t="e"><v>#REF!</v></c><c><f>1+1</f></c>'
        '<c t="b"><v>1</v></c></row>'
    )
    assert list(
        iter_first_sheet_rows(make_workbook_from_xml(rows, shared_strings))
    ) == [
        (2, {1: "plain", 2: "ri ch", 28: "a&b"}),
        (3, {1: "40517", 2: "1500", 3: "0.1", 4: "12345678901234567890"}),
        (9, {1: "007", 4: "True"}),
    ]


def test_expands_scientific_notation_and_parses_dates():
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;mm&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    cases = {
        (0, "1E+23"): "100000000000000000000000",
        (0, "1E-05"): "0.00001",
        (1, "45356"): "2024-03-05 00:00:00",
        (1, "59"): "1900-02-28 00:00:00",
        (1, "1E+9"): "1000000000",
        (2, "45356.75"): "2024-03-05 18:00:00",
        (2, "0.5"): "12:00:00",
        (3, "45356"): "45356",
    }
    cells = "".join(f'<c s="{style}"><v>{value}</v></c>' for style, value in cases)
    ((_, actual),) = iter_first_sheet_rows(
        make_workbook_from_xml(f"<row>{cells}</row>", styles=styles)
    )
    assert list(actual.values()) == list(cases.values())


def test_scan_archives(spark, data_dir):
    expected = [
        (
            archive["archive_id"],
            member_no,
            archive["batch_seq"],
            path,
            len(data),
            hashlib.sha256(data).hexdigest(),
            is_workbook,
        )
        for archive in brute_force.read_table_rows(data_dir, "bom_archives")
        for member_no, path, data in brute_force.entries(archive) or []
        for is_workbook in [brute_force.is_workbook_path(path)]
    ]
    assert to_multiset(loading.scan_archives(spark, data_dir)) == to_multiset(expected)


def test_read_bom_sheets(spark, data_dir):
    expected = []
    for file in brute_force.read_table_rows(data_dir, "loose_workbooks"):
        sheet = brute_force.read_sheet(file["content"])
        if (
            brute_force.is_workbook_path(file["file_path"])
            and sheet
            and not sheet.lacks()
        ):
            metadata = file["file_path"].split("/")[-1], HEADERS[2] in sheet.columns
            expected += [
                (file["workbook_id"], row_seq, *metadata, *cells)
                for row_seq, *cells in sheet.cells(HEADERS)
            ]
    assert to_multiset(loading.read_bom_sheets(spark, data_dir)) == to_multiset(
        expected
    )


def test_load_critical_items(spark, data_dir):
    expected = Counter(map(tidy, brute_force.read_critical_ids(data_dir)))
    assert to_multiset(loading.load_critical_items(spark, data_dir)) == to_multiset(
        expected.items()
    )


def test_ingest_archives(spark, data_dir):
    raw_lines = brute_force.build_raw_lines(brute_force.iter_archived_sheets(data_dir))
    expected = [
        (
            *divmod(file_seq, 1000),
            row_seq,
            batch,
            brute_force.component(code),
            tidy(material),
            description or "",
            name,
            source_type,
        )
        for file_seq, row_seq, batch, source_type, name, has_description, code, material, description in raw_lines
        if code and material and (description or not has_description)
    ]
    assert to_multiset(loading.ingest_archives(spark, data_dir)) == to_multiset(
        expected
    )


def test_quarantine_bad_files(spark, data_dir):
    expected = [
        (archive["archive_id"], 0, None, "unreadable_archive", None)
        for archive in brute_force.read_table_rows(data_dir, "bom_archives")
        if brute_force.entries(archive) is None
    ]
    for archive, member_no, path, sheet in brute_force.iter_archived_sheets(data_dir):
        if sheet is None:
            expected.append(
                (archive["archive_id"], member_no, path, "unreadable_workbook", None)
            )
        elif sheet.lacks():
            expected.append(
                (
                    archive["archive_id"],
                    member_no,
                    path,
                    "missing_columns",
                    ", ".join(sheet.lacks()),
                )
            )
    rejects = loading.quarantine_bad_files(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in rejects) == to_multiset(expected)
    assert all(row.detail for row in rejects)


def test_recover_rewritten_workbooks(spark, data_dir):
    expected = [
        (
            archive["archive_id"],
            member_no,
            row_seq,
            archive["batch_seq"],
            path.split("/")[-1],
            tidy(code),
            tidy(material),
            description or "",
        )
        for archive, member_no, path, sheet in brute_force.iter_archived_sheets(
            data_dir
        )
        if sheet and sheet.lacks() == ["kmfg material"]
        for row_seq, code, material, description in sheet.cells(
            ["Component", "Material", HEADERS[2]]
        )
        if code and material
    ]
    assert to_multiset(
        loading.recover_rewritten_workbooks(spark, data_dir)
    ) == to_multiset(expected)


def test_corrupt_entry_does_not_affect_other_entries(spark, tmp_path):
    valid_workbook = make_workbook(HEADERS, ["KM1", "tin", "Pin"])
    # Simulate corruption: the first entry's bytes no longer match its checksum.
    content = make_zip(
        [("a.xlsx", b"intact"), ("b.xlsx", valid_workbook)], zipfile.ZIP_STORED
    ).replace(b"intact", b"broken")
    archives = make_df(
        spark, [(1, 0, HISTORY, "x.zip", content)], schemas.ARCHIVES_SCHEMA
    )
    assert [row.content for row in scan_archives(archives).collect()] == [
        None,
        valid_workbook,
    ]
    lines, rejects = ingest.ingest_archives(archives, str(tmp_path))
    assert to_multiset(lines.select("file_seq", "component")) == {(2, "KM1"): 1}
    assert to_multiset(rejects.select("member_path", "reason")) == {
        ("a.xlsx", "unreadable_workbook"): 1
    }


def test_ingest_tolerates_random_byte_corruption(spark, tmp_path):
    # Simulate corruption by overwriting a random byte in each archive or in the workbook it contains.
    rng = random.Random(8)

    def corrupt_random_byte(content: bytes) -> bytes:
        offset = rng.randrange(len(content))
        return content[:offset] + rng.randbytes(1) + content[offset + 1 :]

    valid_workbook = make_workbook(HEADERS, ["KM1", "tin", "Pin"])
    methods = [
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ]
    contents = [
        corrupt_random_byte(make_zip([("a.xlsx", valid_workbook)], method))
        for method in methods * 50
    ]
    contents += [
        make_zip([("a.xlsx", corrupt_random_byte(valid_workbook))]) for _ in range(200)
    ]
    contents.append(
        make_zip([("a.xlsx", make_workbook_from_xml(f'<row r="{10**30}"/>'))])
    )
    archives = make_df(
        spark,
        [(n, 0, HISTORY, "x.zip", data) for n, data in enumerate(contents)],
        schemas.ARCHIVES_SCHEMA,
    )
    lines, rejects = ingest.ingest_archives(archives, str(tmp_path))
    assert set(to_multiset(lines.select("component", "material"))) == {("KM1", "TIN")}
    assert rejects.count() > 200


def test_strict_mode_fails_on_unreadable_files_only(spark, tmp_path):
    with pytest.raises(InputError, match=r"~\$B.xlsx in in/again.zip can't be read"):
        ingest.ingest_archives(
            make_df(spark, make_edge_case_archives(), schemas.ARCHIVES_SCHEMA),
            str(tmp_path / "a"),
            strict=True,
        )
    assert not (tmp_path / "a").exists()
    no_header_df = make_df(
        spark,
        [(1, 0, HISTORY, "x.zip", make_zip([("a.xlsx", make_workbook())]))],
        schemas.ARCHIVES_SCHEMA,
    )
    assert (
        ingest.quarantine_bad_files(
            no_header_df, str(tmp_path / "b"), strict=True
        ).count()
        == 1
    )


def test_ingest_is_idempotent(spark, tmp_path):
    archives = make_df(spark, make_edge_case_archives(), schemas.ARCHIVES_SCHEMA)
    first_result = to_multiset(ingest.ingest_archives(archives, str(tmp_path)).lines)
    assert (
        to_multiset(ingest.ingest_archives(archives, str(tmp_path)).lines)
        == first_result
    )


def test_on_disk_and_in_memory_archives_yield_same_entries(spark, tmp_path):
    contents = [content for *_, content in make_edge_case_archives()]
    folder = tmp_path / "drop 100%" / "Tür"
    folder.mkdir(parents=True)
    for i, content in enumerate(contents):
        (folder / f"part {i}.ZIP").write_bytes(content)
    (folder / "notes.txt").write_text("no archive")
    in_memory_df = make_df(
        spark,
        [(n, 2, HISTORY, "", data) for n, data in enumerate(contents, 1)],
        schemas.ARCHIVES_SCHEMA,
    )
    on_disk_df = read_archive_files(spark, str(tmp_path), 2, HISTORY)
    ignored_cols = ("archive_path", "upload_id")
    assert to_multiset(scan_archives(on_disk_df).drop(*ignored_cols)) == to_multiset(
        scan_archives(in_memory_df).drop(*ignored_cols)
    )


def test_reads_workbooks_with_hidden_paths_and_special_characters(spark, tmp_path):
    names = [
        ".c.xlsx",
        "_b 100%.xlsx",
        "_old/.new/d.xlsx",
        "_old/d.xlsx",
        "a.xlsx",
        "e[1]{x}*.xlsx",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(make_workbook(HEADERS, [name, "tin", "Pin"]))
    actual = read_bom_sheets(read_workbook_files(spark, str(tmp_path)))
    expected = [
        (workbook_id, name.split("/")[-1], name)
        for workbook_id, name in enumerate(names, 1)
    ]
    assert to_multiset(
        actual.select("workbook_id", "source_file", "component_raw")
    ) == to_multiset(expected)


def test_hidden_empty_and_oversized_archives_on_hadoop_filesystem(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    valid_zip = make_zip(
        [("a.xlsx", make_workbook(HEADERS, ["KM1", "tin", "Pin"]))], zipfile.ZIP_STORED
    )
    for name, content in {
        "_b.zip": valid_zip,
        "c.zip": valid_zip,
        "huge.zip": valid_zip * 2,
        "0.zip": b"",
    }.items():
        (tmp_path / "in" / name).write_bytes(content)
    monkeypatch.setattr(files, "LARGEST_VALUE", len(valid_zip))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drop.link./in", (tmp_path / "in").as_uri()
    )
    archives = read_archive_files(spark, "viewfs://drop/in", 0, HISTORY)
    lines, rejects = ingest.ingest_archives(archives, str(tmp_path / "out"))
    assert to_multiset(lines.select("archive_id", "component")) == to_multiset(
        [(2, "KM1"), (3, "KM1")]
    )
    expected = [
        (f"viewfs://drop/in/{name}", "unreadable_archive")
        for name in ("0.zip", "huge.zip")
    ]
    assert to_multiset(rejects.select("archive_path", "reason")) == to_multiset(
        expected
    )
    with pytest.raises(InputError, match="0.zip can't be read"):
        ingest.ingest_archives(archives, str(tmp_path / "out"), strict=True)


def test_reads_all_rows_of_large_workbook_from_directory(spark, tmp_path):
    rows = [["tin", f"KM{i}", "ignored"] for i in range(5000)]
    (tmp_path / "long.xlsx").write_bytes(
        make_workbook(["kmfg material", "Component", "Component"], *rows)
    )
    (tmp_path / "broken.xlsx").write_bytes(b"made-up bytes that are no workbook")
    actual = read_bom_sheets(read_workbook_files(spark, str(tmp_path)))
    expected = [(2, "long.xlsx", i + 2, f"KM{i}") for i in range(5000)]
    assert to_multiset(
        actual.select("workbook_id", "source_file", "row_seq", "component_raw")
    ) == to_multiset(expected)


def test_invalid_critical_workbooks_are_reported(spark, odd_dir, tmp_path, caplog):
    workbooks = Dataset(spark, odd_dir).table("critical_workbook")
    reports = ReportFolder(spark, str(tmp_path))
    assert to_multiset(
        load_critical_items(workbooks, id_header="Id", reports=reports)
    ) == {("KM1", 1): 1}
    assert (
        "broken.xlsx: BadZipFile" in caplog.text
        and "list.bin: no column Id" in caplog.text
    )
    rejects = spark.read.parquet(reports.location("critical_rejects")).drop("detail")
    assert to_multiset(rejects) == to_multiset(
        [("broken.xlsx", "unreadable_workbook"), ("list.bin", "missing_columns")]
    )
    with pytest.raises(InputError, match="other.xlsx: no column ItemID"):
        load_critical_items(workbooks.filter("file_path <> 'broken.xlsx'"), strict=True)


def test_file_listing_tasks_are_capped_at_default_parallelism(
    spark, tmp_path, configure
):
    sc = spark.sparkContext
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    configure({config_key: "5000"})
    num_files = sc.defaultParallelism + 60
    tracker = sc.statusTracker()
    for i in range(num_files):
        (tmp_path / f"{i}.xlsx").write_bytes(make_workbook())
    sc.setLocalProperty("spark.jobGroup.id", "lookups")
    try:
        workbooks = read_workbook_files(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert workbooks.filter("content IS NOT NULL").count() == num_files
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("lookups")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        sum(tracker.getStageInfo(stage).numTasks for stage in stages)
        == sc.defaultParallelism
    )
    assert spark.conf.get(config_key) == "5000"
