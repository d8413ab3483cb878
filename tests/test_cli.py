"""Tests that each CLI command runs its job and prints the result."""

import pytest

from filmsieve.cli import main
from filmsieve.jobs.upsert import FilmTable
from filmsieve.plans.statements import statement
from filmsieve.sources.stored import VersionedTableStore
from tests.awkward import ARCHIVE_FILES, CSV_FILES
from tests.builders import HEADER, write_files
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_downstream_commands_read_cleaned_catalog(run, tmp_path, awkward_dir):
    source = write_files(tmp_path / "in", CSV_FILES)
    catalog = tmp_path / "catalog"
    assert "rows_clean" in run("clean", source, catalog)
    assert "|short|" in run(
        "sql", catalog, "SELECT title FROM valid_movies WHERE movie_id = '2'"
    )
    assert "genre_entries" in run("publish", catalog, tmp_path / "published")
    updates_path = f"{awkward_dir}/movie_updates.parquet"
    stream_output = run(
        "stream",
        "genre-activity",
        updates_path,
        tmp_path / "live",
        "--catalog",
        catalog,
    )
    assert "Unknown" in stream_output


def test_file_commands(run, tmp_path):
    source = write_files(tmp_path / "in", CSV_FILES)
    archive = write_files(tmp_path / "old", ARCHIVE_FILES)
    assert "2031" in run("year-average", source)
    assert "word," in run("word-count", source)
    assert "empty.csv" in run("audit", source)
    assert "2,short,2001,7,100" in run("load-strict", source, tmp_path / "strict")
    assert "lacks.csv" in run("load-archive", archive, tmp_path / "archive")


def test_merge(spark, run, tmp_path, awkward_dir):
    updates_path = f"{awkward_dir}/movie_updates.parquet"
    raw_path = f"{awkward_dir}/raw_movies.parquet"
    assert "last_update_id" in run(
        "merge", updates_path, tmp_path, "--start-from", raw_path, "--rows", 1
    )
    merged_df = FilmTable(spark, str(tmp_path)).read()
    assert_matches_sql(merged_df, statement("catalog_upsert"), awkward_dir)


def test_export_commands(run, tmp_path):
    source = write_files(tmp_path / "in", CSV_FILES)
    new_export = write_files(
        tmp_path / "later", {"a.csv": f"{HEADER}\nfresh,t,2001,7,100"}
    )
    assert "fresh|  added" in run("diff", source, new_export, tmp_path / "diff")
    assert "repacked/000001" in run(
        "repack", source, tmp_path / "even", "--file-bytes", 200
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        ("quarantine_rejected_rows", "quarantine"),
        ("yearly_trend_refresh", "2026-03-02"),
    ],
)
def test_query_writes_tables_under_output_dir(
    spark, run, tmp_path, awkward_dir, query, table
):
    run("query", query, awkward_dir, "--output", tmp_path)
    assert (
        not VersionedTableStore(spark, f"{tmp_path}/tables/{query}")
        .read(table)
        .isEmpty()
    )


def test_queries_are_listed_run_and_stored(run, tmp_path, awkward_dir):
    assert "top_words: The ten most frequent words." in run("list")
    assert "word_count" in run("query", "top_words", awkward_dir, "--output", tmp_path)
    assert list(tmp_path.glob("top_words/*/*.parquet"))


def test_genre_activity_requires_catalog(run):
    with pytest.raises(SystemExit):
        run("stream", "genre-activity", "in", "out")
