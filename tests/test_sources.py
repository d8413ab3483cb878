"""Test the source readers against Python's built-in CSV reader."""

import random

import pytest

from filmsieve.schema import CORRUPT_RECORD, RAW_COLUMNS, REQUIRED_COLUMNS
from filmsieve.sources import csv_files, file_audit, packed
from filmsieve.sources.tables import read_table
from filmsieve.sources.text_files import read_lines
from tests import brute_force
from tests.awkward import ARCHIVE_FILES, CSV_FILES, PARSER_STRESS_FILES
from tests.builders import HEADER, make_df, write_files
from tests.compare import assert_rows


def make_packed_df(spark, files):
    return make_df(spark, files.items(), "file_name string, content string")


@pytest.fixture(scope="module")
def exports(spark, sample_dir):
    return {**dict(read_table(spark, sample_dir, "movie_files").collect()), **CSV_FILES}


@pytest.fixture(scope="module")
def folder(exports, tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("exports"), exports)


def test_read_csv_preserves_all_records(spark, exports, folder):
    assert_rows(
        csv_files.read_csv(spark, folder, RAW_COLUMNS),
        brute_force.expected_scan_rows(exports),
    )


def test_corrupt_record_detection_is_unaffected_by_column_pruning(
    spark, exports, folder
):
    records_df = csv_files.read_csv(spark, folder, RAW_COLUMNS, strict=True)
    valid_df = records_df.filter(records_df[CORRUPT_RECORD].isNull())
    expected = brute_force.expected_scan_rows(exports, sound_only=True)
    assert valid_df.count() == len(expected)
    assert_rows(valid_df.select("year"), [(row[3],) for row in expected])


def test_large_file_is_split_across_tasks_without_changing_results(
    spark, exports, tmp_path, configure
):
    bodies = [content.partition("\n")[2] for content in exports.values()]
    bodies += [
        "9,no quotes at all\n" * 3000,
        '8,5" disk,7"\n' * 2001,
        '7,"a\n"",\n,"\n' * 2000,
    ]
    files = {"large +%20.csv": "\n".join([HEADER, *bodies]), "007": f"{HEADER}\n1\n"}
    folder = write_files(tmp_path, files)
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    records_df = csv_files.read_csv(spark, folder, strict=True)
    assert len(records_df.inputFiles()) > 10
    assert_rows(records_df.drop(CORRUPT_RECORD), brute_force.expected_scan_rows(files))
    valid_df = records_df.filter(records_df[CORRUPT_RECORD].isNull())
    assert valid_df.count() == len(
        brute_force.expected_scan_rows(files, sound_only=True)
    )


def test_handles_quoted_carriage_returns_and_variable_field_counts(spark, tmp_path):
    folder = write_files(tmp_path, PARSER_STRESS_FILES)
    expected = brute_force.expected_scan_rows(PARSER_STRESS_FILES)
    assert_rows(csv_files.read_csv(spark, folder), expected)
    assert_rows(csv_files.read_csv_lines(spark, folder), expected)
    assert_rows(
        file_audit.audit_folder(spark, folder),
        brute_force.expected_audit_rows(PARSER_STRESS_FILES),
    )


def test_input_splits_can_start_anywhere_in_a_record(spark, tmp_path, configure):
    # A line containing only a quote is ambiguous: it can either open or close a quoted field.
    ambiguous = f'"\n\n1,looks,whole,{"x" * 900}\r\n"\n4,{"y" * 700}\n'
    multiline = '2,"' + "on and on\n" * 1500 + '"\r\n\r\n3,plain\n'
    files = {"a.csv": f"{HEADER}\n{ambiguous * 15}{multiline}{ambiguous * 5}"}
    configure({"spark.sql.files.maxPartitionBytes": "3500"})
    records_df = csv_files.read_csv(spark, write_files(tmp_path, files), RAW_COLUMNS)
    assert_rows(records_df, brute_force.expected_scan_rows(files))


@pytest.mark.parametrize("read", [csv_files.read_csv, csv_files.read_csv_lines])
def test_header_mismatch_raises_with_file_name(spark, tmp_path, read):
    files = {
        "a.csv": "id,title\n1,x",
        "b.csv": '"id",title\r\n2,y',
        "c.csv": "title,id\nz,3",
    }
    with pytest.raises(ValueError, match="header of c.csv differs"):
        read(spark, write_files(tmp_path, files))


def test_column_names_come_from_the_header(spark, tmp_path):
    files = {
        "a.csv": "",
        "b.csv": "\N{ZERO WIDTH NO-BREAK SPACE}id,run.time\r\n1,90\r\n",
    }
    records_df = csv_files.read_csv(spark, write_files(tmp_path, files))
    assert records_df.columns == ["file_name", "id", "run.time"]
    assert_rows(records_df, [("b.csv", "1", "90")])


def test_read_csv_raises_when_no_file_has_a_header(spark, tmp_path):
    with pytest.raises(ValueError, match="has a header"):
        csv_files.read_csv(spark, write_files(tmp_path, {"a.csv": ""}))


def test_readers_parse_random_well_formed_files(spark, tmp_path, configure):
    rng = random.Random(7)
    tokens = ["a", " ", "\t", ",", '"', '"', "\n", "\r\n", "\r", "\\", "#", "雪"]

    def generate_field():
        value = "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        needs_quotes = rng.random() < 0.2 or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def generate_record():
        field_count = rng.choice([1, 2, 9, 10, 10, 10, 11])
        return ",".join(generate_field() for _ in range(field_count)) + rng.choice(
            ["\n", "\r\n"]
        )

    files = {
        f"{n}.csv": f"{HEADER}\n" + "".join(generate_record() for _ in range(500))
        for n in range(4)
    }
    folder = write_files(tmp_path, files)
    expected = brute_force.expected_scan_rows(files)
    assert_rows(csv_files.read_csv(spark, folder), expected)
    assert_rows(
        file_audit.audit_folder(spark, folder), brute_force.expected_audit_rows(files)
    )
    assert_rows(
        packed.parse_records_by_header(make_packed_df(spark, files)),
        brute_force.expected_rows_by_header(files),
    )
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    assert_rows(csv_files.read_csv(spark, folder), expected)


def test_read_csv_lines_splits_records_at_quoted_newlines(spark, tmp_path):
    content = 'a,b,c\r\n1,"x, ""y""","open, still\nrest",z\r\n\r\n  \n2,5" disk,c,surplus\n3,\r\n'
    records_df = csv_files.read_csv_lines(
        spark, write_files(tmp_path, {"f.csv": content})
    )
    expected = [
        ("1", 'x, "y"', "open, still"),
        ('rest"', "z", None),
        ("2", '5" disk', "c"),
        ("3", None, None),
    ]
    assert_rows(records_df.drop("file_name"), expected)
    assert_rows(records_df.select("b"), [(row[1],) for row in expected])


def test_read_lines_preserves_blank_and_duplicate_lines(spark, tmp_path):
    folder = write_files(tmp_path, {"a.txt": "x\r\n\n  x\n", "b.txt": "x", "c.txt": ""})
    assert_rows(read_lines(spark, folder), [("x",), ("",), ("  x",), ("x",)])


def test_audit_folder_matches_reference(spark, exports, folder):
    assert_rows(
        file_audit.audit_folder(spark, folder), brute_force.expected_audit_rows(exports)
    )


def test_audit_packed_matches_reference(spark, exports):
    assert_rows(
        file_audit.audit_packed(make_packed_df(spark, exports)),
        brute_force.expected_audit_rows(exports),
    )


def test_pack_files_preserves_file_contents(spark, exports, folder):
    assert_rows(packed.pack_files(spark, folder), exports.items())


def test_pack_files_rejects_oversized_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packed, "MAX_PACKED_BYTES", 5)
    with pytest.raises(ValueError, match="big.csv is too large"):
        packed.pack_files(
            spark, write_files(tmp_path, {"a.csv": "id", "big.csv": HEADER})
        )


def test_archives_are_parsed_with_per_file_headers(spark, sample_dir):
    files = {
        **dict(read_table(spark, sample_dir, "archive_files").collect()),
        **ARCHIVE_FILES,
    }
    files.update(CSV_FILES)
    assert_rows(
        packed.parse_records_by_header(make_packed_df(spark, files)),
        brute_force.expected_rows_by_header(files),
    )


def test_rejected_archives_report_missing_columns(spark):
    missing_columns = [
        name for name in REQUIRED_COLUMNS if name not in ("movie_id", "year")
    ]
    rejected_df = packed.refused_files(make_packed_df(spark, ARCHIVE_FILES))
    assert_rows(
        rejected_df,
        [("empty.csv", list(REQUIRED_COLUMNS)), ("lacks.csv", missing_columns)],
    )


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path):
    files = {"f.csv": f'{HEADER}\n1,5" disk\n2,next\n'}
    expected = [("1", '5" disk'), ("2", "next")]
    for records_df in (
        csv_files.read_csv(spark, write_files(tmp_path, files)),
        packed.parse_records_by_header(make_packed_df(spark, files)),
    ):
        assert_rows(records_df.select("movie_id", "title"), expected)
