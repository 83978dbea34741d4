"""Searches in a small stored index; the messages are made up for the test."""

from __future__ import annotations

from keywise.plans import search

LINES = ["1 // Red kite, red.", "1 // Red kite, red.", "2 // red", "3 // blue kite", "4 // ", "no tag", "5 // RED", "5 // green"]


def found(spark, folder, *searches, **settings):
    rows = search.search(spark, folder, searches, **settings).collect()
    return sorted((r.search, r.place, r.sender) for r in rows)


def test_best_matches_come_first_and_ties_by_sender(spark, tmp_path):
    folder = str(tmp_path / "index")
    search.store_index(spark.createDataFrame([(line,) for line in LINES], "line string"), folder)
    assert found(spark, folder, "blue KITE,") == [("blue KITE,", 1, "3"), ("blue KITE,", 2, "1")]
    assert found(spark, folder, "green", "green", "absent", " ,") == [("green", 1, "5")]
    assert found(spark, folder, "red") == [("red", 1, "2"), ("red", 2, "5"), ("red", 3, "1")]  # short messages first
    assert found(spark, folder, "red", places=1) == [("red", 1, "2")]
    assert found(spark, folder, " ") == []


def test_an_empty_feed_has_no_matches(spark, tmp_path):
    folder = str(tmp_path / "index")
    search.store_index(spark.createDataFrame([], "line string"), folder)
    assert found(spark, folder, "red") == []


def test_a_larger_feed_is_sorted_in_more_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "BYTES_IN_PART", 100)
    folder = str(tmp_path / "index")
    lines = [(f"{i} // word{i} other word{i}, word{i % 7}",) for i in range(100)]
    search.store_index(spark.createDataFrame(lines, "line string"), folder)
    for table in ("messages", "postings"):
        assert len(list((tmp_path / "index" / table).glob("part-*.parquet"))) > 20
    times = {(r.word, r.message): r.times for r in spark.read.parquet(f"{folder}/postings").collect()}
    assert len(times) == 293 and sum(times.values()) == 400
    assert found(spark, folder, "word50") == [("word50", 1, "50")]
