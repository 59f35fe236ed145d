"""Tests for parsing and staging export files, using synthetic valid and malformed files."""

import json
import random
from collections import namedtuple

import pytest

from fieldcheck.operators import exports
from fieldcheck.operators.exports import ParsedFiles
from fieldcheck.sources import downloads
from fieldcheck.sources.downloads import list_export_folder, read_export_folder
from tests.helpers import assert_rows_equal, create_df
from tests.plain.exports import read_csv
from tests.plain.tables import group_by

File = namedtuple("File", "problem header records")


def reassemble_files(files_df):
    """Parse the files and reassemble their blocks into one File each, ordered by file ID."""
    parsed = ParsedFiles(files_df)
    files_by_id = {
        file.file_id: (file.problem, file.header, [])
        for file in parsed.manifest().collect()
    }
    for block in parsed.readable().sort("records_before", "records").collect():
        assert block.records_before == len(files_by_id[block.file_id][2])
        files_by_id[block.file_id][2].extend(block.records)
    return [File(*files_by_id[file_id]) for file_id in sorted(files_by_id)]


def random_csv_texts(seed, count, max_tokens):
    rng = random.Random(seed)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "\r", "a", "é🙂", " ", "\ufeff"]
    return [
        rng.choice(["", "h,h,h,h\n"])
        + "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(count)
    ]


def create_catalog_df(spark, *form_ids):
    return create_df(spark, "form_id string", [(form_id,) for form_id in form_ids])


def test_chunked_reads_preserve_all_bytes_and_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(downloads, "PART_BYTES", 6)
    monkeypatch.setattr(exports, "LINES_PER_BLOCK", 2)
    large_csv = (
        "\ufeffa,b\r\n"
        + "".join(f'{i},"x\n\n""{i}\n"\n\n' for i in range(300))
        + "last"
    )
    bodies = [large_csv, *filter(None, random_csv_texts(5, 120, 40))]
    (folder := tmp_path / "r1" / "form" / "csv").mkdir(parents=True)
    for page_number, body in enumerate(bodies):
        (folder / f"{page_number}.csv").write_bytes(body.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        files_df = read_export_folder(spark, str(tmp_path)).checkpoint()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    parts_by_file = group_by(
        files_df.sort("file_id", "first_line").collect(), lambda part: part.file_id
    )
    assert [
        "".join(part.body for part in parts) for parts in parts_by_file.values()
    ] == bodies
    assert (
        max(len(part.body) for parts in parts_by_file.values() for part in parts) < 100
    )
    actual = [
        None if f.problem else [f.header, *f.records]
        for f in reassemble_files(files_df)
    ]
    assert actual == list(map(read_csv, bodies))


def test_reads_export_folder_in_page_order(spark, tmp_path):
    folder = tmp_path / "2025-01-01_00-00-00" / "wells + 100% é" / "csv"
    folder.mkdir(parents=True)
    for name, content in {"page-10.csv": b"a\n\xff", "page-2.csv": b"a\n2"}.items():
        (folder / name).write_bytes(content)
    files_df = read_export_folder(spark, str(tmp_path)).sort("file_id").drop("file_id")
    source = ("2025-01-01_00-00-00", "wells + 100% é", "csv")
    assert list(map(tuple, files_df.collect())) == [
        (*source, "a\n2", 0),
        (*source, "a\n\ufffd", 0),
    ]


def test_pages_are_sorted_numerically(spark, tmp_path):
    page_numbers = ["", "1", "999999", "1000000", "20250101235959", "20250102000000"]
    (folder := tmp_path / "r1" / "wells" / "list").mkdir(parents=True)
    for page_number in page_numbers:
        (folder / f"page-{page_number}.json").write_text(f"[{page_number}]")
    files_df = read_export_folder(spark, str(tmp_path), "r1").sort("file_id")
    assert [file.body for file in files_df.collect()] == [
        f"[{page_number}]" for page_number in page_numbers
    ]
    assert_rows_equal(
        list_export_folder(spark, str(tmp_path)),
        [file[:4] for file in files_df.collect()],
    )
    assert read_export_folder(spark, str(tmp_path), "r2").isEmpty()
