"""Recommendations and word weights on small made-up tables."""

from __future__ import annotations

import math

from tessera.plans import recommend, text


def test_strengths_add_up_and_leave_out_rated_items(spark):
    current = spark.createDataFrame([(1, 10, 5, 1), (1, 11, 2, 1), (2, 10, 1, 1)], "user_id bigint, item_id bigint, rating int, ts bigint")
    similar = [(10, 1, 12, 0.5, 60), (11, 1, 12, 1.0, 60), (10, 2, 11, 0.9, 60), (11, 2, 13, 0.25, 60), (10, 3, 14, 0.75, 60)]
    similar = spark.createDataFrame(similar, "item_id bigint, rank int, other_item_id bigint, score double, num_pairs bigint")
    # User 1 has an unusable rating of item 13, which is therefore known.
    rated = current.select("user_id", "item_id").unionByName(spark.createDataFrame([(1, 13)], "user_id bigint, item_id bigint"))
    found = {tuple(r)[:2]: r["strength"] for r in recommend.strengths(current, similar, rated).collect()}
    assert found == {(1, 12): 4.5, (1, 14): 3.75, (2, 12): 0.5, (2, 11): 0.9, (2, 14): 0.75}


def test_word_weights_of_text_files(spark, tmp_path):
    # Made-up books; one has no words and still counts as a book.
    books = {1: "Der Wal, der WAL\nder", 2: "der Hund", 3: " \n--\n"}
    for book, content in books.items():
        (tmp_path / f"book_id={book}").mkdir()
        (tmp_path / f"book_id={book}" / "part.txt").write_text(content, encoding="utf-8")
    found = {tuple(r)[:4]: r["weight"] for r in text.distinctive_words_per_book(spark, str(tmp_path)).collect()}
    wanted = {(1, "der", 3, 2): 3 * math.log(1.5), (1, "wal", 2, 1): 2 * math.log(3), (2, "der", 1, 2): math.log(1.5), (2, "hund", 1, 1): math.log(3)}
    assert found.keys() == wanted.keys() and all(abs(found[k] - wanted[k]) < 1e-12 for k in wanted)
