"""Benchmark items in documents, against a search for the items' words in a row."""

from __future__ import annotations

from ratinglab.llm import decontamination as search


def test_finds_what_a_plain_search_finds(spark, sf_mid):
    docs, items = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "benchmark"))
    found = {(row.doc_id, row.item_id) for row in search.find_contamination(docs, items).collect()}
    in_a_row = lambda text: b" " + b" ".join(search.words_of(text)) + b" "
    items = [(row.item_id, in_a_row(row.text)) for row in items.collect()]
    bodies = [(row.doc_id, in_a_row(row.text)) for row in docs.collect()]
    expected = {(doc_id, item_id) for doc_id, body in bodies for item_id, item in items if item in body}
    assert expected
    assert found == expected


def test_odd_rows(spark):
    item = "Which river runs through the old town of Verdell? The answer is the slow Amber."
    items = spark.createDataFrame([(1, item), (2, None), (3, "?!"), (4, item), (5, "one word")], "item_id bigint, text string")
    rows = [
        (1, "So: " + item.upper().replace(" ", "\n") + " And more."),
        (2, None),
        (3, ""),
        (4, "Which river runs through the old town of Verdell? Nobody here can say it at all."),
        (5, "filler words " * 3000 + item),
        (5, "filler words " * 3000 + item),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = [(row.doc_id, row.item_id) for row in search.find_contamination(docs, items).collect()]
    assert sorted(found) == [(1, 1), (1, 4), (5, 1), (5, 1), (5, 4), (5, 4)]
    assert search.find_contamination(docs.limit(0), items).collect() == []
    assert search.find_contamination(docs, items.limit(0)).collect() == []


def test_items_in_several_parts_and_of_one_word(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_PER_PART", 2)
    texts = ["Yes", "the quick zebra ran", "a slow amber river", "no such thing here", "seven green towers stood"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")
    docs = spark.createDataFrame([(i, f"Yes, {text}, he said.") for i, text in enumerate(texts)], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in search.find_contamination(docs, items).collect()) == [(i, i) for i in range(1, 5)]


def test_partial_copies_and_scripts_without_spaces(spark):
    words = [f"word{k}" for k in range(40)]
    chinese = "维德尔老城中间流过的是哪一条河流答案是缓慢的琥珀河"
    question = "Which river runs through the old town of Verdell, past the mill and the market?"
    items = spark.createDataFrame(
        [(1, " ".join(words), None), (2, " ".join(words[:16])[::-1], None), (3, chinese, None), (4, question, "The Amber"), (5, "quick zebra", None)],
        "item_id bigint, text string, answer string",
    )
    changed = " ".join(words[:16])[::-1].split()
    changed[13] = "other"
    rows = [
        (1, "Before it " + " ".join(words[:35]) + " and after it."),
        (2, "Before it " + " ".join(changed) + " and after it."),
        (3, "他们问：" + chinese[:12] + "，" + chinese[12:] + "。然后大家都回家了"),
        (4, question + " It is the Amber."),
        (5, question + " Nobody can say."),
        (6, "There a quick zebra ran."),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(row.doc_id, row.item_id) for row in search.find_contamination(docs, items).collect()}
    assert found == {(1, 1), (2, 2), (3, 3), (4, 4), (6, 5)}
