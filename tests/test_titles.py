"""Tests for ranking titles by how widely they are banned."""

from shelfwatch.analysis.titles import most_banned_titles
from shelfwatch.sources.tables import read_table
from tests.support import collect_rows, scanned_columns, write_tables


def test_ranks_most_banned_titles_in_single_scan(spark, tmp_path):
    rows = [
        (1, "north", "Salt  Road"),
        (1, "north", "Salt Road"),
        (2, "south", "SALT ROAD"),
        (None, None, "salt road"),
        (1, "north", "Rime"),
        (3, "north", "RIME"),
        (1, "north", "Ember"),
        (1, "north", " "),
    ]
    submissions = [dict(zip(("doc_id", "state", "title"), row)) for row in rows]
    records = read_table(
        spark,
        write_tables(tmp_path, {"submitted_records": submissions}),
        "submitted_records",
    )
    top_titles = most_banned_titles(records, n=2)
    assert scanned_columns(top_titles, "submitted_records") == [
        ["doc_id", "state", "title"]
    ]
    assert collect_rows(top_titles) == [
        ("salt road", 1, "Salt Road", 2, 2, 4, ("north", "south")),
        ("rime", 2, "RIME", 1, 2, 2, ("north",)),
    ]
