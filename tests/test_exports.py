"""Tests for diffing and repacking full CSV exports."""

import csv
import io
import re
from pathlib import Path

import pytest

from filmsieve.jobs import diff, repack
from filmsieve.schema import RAW_COLUMNS
from filmsieve.sources.csv_files import read_csv
from filmsieve.sources.stored import VersionedTableStore
from filmsieve.sources.tables import read_table
from tests import brute_force
from tests.awkward import CSV_FILES
from tests.builders import HEADER, make_record, write_files
from tests.compare import assert_rows


def to_csv_text(records):
    buffer = io.StringIO()
    csv.DictWriter(buffer, RAW_COLUMNS).writerows(records)
    return f"{HEADER}\n{buffer.getvalue()}"


@pytest.fixture
def compare(spark, tmp_path):
    def run_diff(old_files, new_files):
        export_dirs = write_files(tmp_path / "old", old_files), write_files(
            tmp_path / "new", new_files
        )
        return diff.diff_exports(spark, *export_dirs, str(tmp_path / "out"))

    return run_diff


def test_diff_detects_added_removed_and_changed_movies(compare):
    old = [
        make_record(1, year="1994年"),
        make_record(2, year=None),
        make_record(3),
        make_record(4),
        make_record(5),
    ]
    new = [
        make_record(1, year=1994),
        make_record(1, rating_count=1, year=1950),
        make_record(2, year=None),
        make_record(3, summary="a\nplot", rating_score=None, title="title", year=1950),
        make_record(4, year=1888),
        make_record(" 5", year=1950),
    ]
    changes_df, counts = compare(
        {"a.csv": to_csv_text(old)}, {"b.csv": to_csv_text(new)}
    )
    expected = [
        (
            "3",
            "changed",
            ["title", "year", "rating_score", "summary"],
            7.0,
            None,
            500,
            500,
        ),
        ("4", "removed", [], 7.0, None, 500, None),
        ("5", "removed", [], 7.0, None, 500, None),
        (" 5", "added", [], None, 7.0, None, 500),
    ]
    assert_rows(diff.rating_changes(changes_df), expected)
    assert_rows(
        changes_df.filter("movie_id = '3'").select("old.year", "new.year"),
        [(2015, 1950)],
    )
    assert counts == {"added": 1, "removed": 2, "changed": 1, "unchanged": 2}


def test_diff_skips_year_imputation_when_old_export_has_no_median(compare):
    old = [make_record(1, year=None)]
    new = [make_record(2), make_record(1, year=None)]
    _, counts = compare({"a.csv": to_csv_text(old)}, {"a.csv": to_csv_text(new)})
    assert counts == {"added": 1, "removed": 0, "changed": 0, "unchanged": 1}


def test_diff_of_empty_exports_has_no_changes(compare):
    changes_df, counts = compare({"a.csv": HEADER}, {"a.csv": HEADER})
    assert changes_df.isEmpty() and counts == dict.fromkeys(diff.OUTCOMES, 0)


@pytest.fixture(scope="module")
def dump(spark, sample_dir):
    edge_case_csv = to_csv_text(
        [make_record("#1", title=" pad\\ ", genres='"', summary="a\r\nb\rc\n\nd ")]
    )
    return {
        **dict(read_table(spark, sample_dir, "dump_files").collect()),
        **CSV_FILES,
        "odd": edge_case_csv,
    }


def test_repack_writes_evenly_sized_files_with_one_record_per_line(
    spark, dump, tmp_path
):
    expected = [
        [field and re.sub(r"\r\n|\r|\n", " ", field) for field in fields]
        for _, *fields in brute_force.expected_scan_rows(dump)
    ]
    source = write_files(tmp_path / "in", dump)
    output = str(tmp_path / "out")
    repacked_dir, count, records_df = repack.repack_csv(
        spark, source, output, file_bytes=150_000
    )
    assert count == len(expected)
    assert_rows(records_df, expected)
    assert_rows(read_csv(spark, repacked_dir).drop("file_name"), expected)
    file_sizes = [path.stat().st_size for path in Path(repacked_dir).glob("*.csv")]
    max_record_bytes = max(len(str(fields).encode()) for fields in expected)
    assert (
        len(file_sizes) > 2
        and max(file_sizes) < 1.1 * min(file_sizes) + max_record_bytes
    )
    assert_rows(repack.repack_csv(spark, repacked_dir, output).records, expected)


def test_failed_repack_validation_keeps_previous_version(spark, tmp_path, monkeypatch):
    source = write_files(tmp_path / "in", CSV_FILES)
    output = str(tmp_path / "out")
    previous_result = repack.repack_csv(spark, source, output)
    monkeypatch.setattr(
        repack, "read_csv_lines", lambda *_: previous_result.records.limit(1)
    )
    with pytest.raises(repack.RepackMismatchError):
        repack.repack_csv(spark, source, output)
    assert (
        VersionedTableStore(spark, output)
        .folder(repack.REPACKED_DIR)
        .endswith(previous_result.folder)
    )
