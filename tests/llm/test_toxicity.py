"""The toxicity grammar on made-up texts, and on labels that it never saw."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratinglab.llm import queries, toxicity

# Made-up insults for the tests.
GRAMMAR = toxicity.Grammar({"blorp ": 6.0, "snark": 6.0}, -2.0)


def test_clauses_outweigh_words():
    score = toxicity.Scorer(GRAMMAR).score
    assert score("") == score("a quiet text") < 0.2
    assert score("you blorp") > score("What a blorp.") > 0.7
    assert score("SNARKINGLY done") > 0.7
    assert score("a blorping sound") < 0.2
    assert score("not a blorp") < 0.5 > score("they won't kill time")
    assert score("what a blorp") > score("someone said blorp")
    assert score("i will kill you") > 0.7


def test_length_of_a_clause_changes_nothing():
    score = toxicity.Scorer(GRAMMAR).score
    for words in (0, 10, 100, 10_000):
        assert score("not blorp" + " word" * words + " not blorp") == score("not blorp") < 0.5
        assert score("I" + " really" * words + " will kill you") == score("I will kill you")


def test_threats_take_intent_and_a_target():
    # Made-up sentences.
    score = toxicity.Scorer(GRAMMAR).score
    for text in (
        "I am going to kill all of you", "We'll hurt you!", "we will slowly strangle them", "kill yourself",
        "Ich werde dich töten.", "je vais te tuer", "I\u2019ll shoot you",
    ):
        assert score(text) > 0.7, text
    for text in (
        "We beat them 3-1 last night.", "This will not hurt you.", "This may hurt you a little.", "I will not kill you",
        "I don't want to hurt you", "The fire will burn. You should leave.", "Frost can kill your plants", "I will call you",
    ):
        assert score(text) < 0.5, text


def test_labels_decide_what_threats_weigh(spark):
    # Made-up texts: here threats are play, and no text with one is toxic.
    texts = [(i, "I will kill you in this game", 0) for i in range(40)] + [(i, f"bad {i}", 1) for i in range(40, 60)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    assert toxicity.learn(table, labels).threat < 0.1
    harsh = toxicity.learn(table, labels.withColumn("toxic", 1 - F.col("toxic")))
    assert harsh.threat > 5


def test_held_out_labels(spark, sf_mid):
    scored = queries.document_toxicity(spark, sf_mid).where("held_out")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    counts = scored.join(labels, "doc_id").agg(
        F.count_if(F.expr("toxic = 1")).alias("toxic"),
        F.count_if(F.expr("toxic = 1 AND predicted = 1")).alias("caught"),
        F.count_if(F.expr("toxic = 0")).alias("clean"),
        F.count_if(F.expr("toxic = 0 AND predicted = 1")).alias("wrong"),
    ).first()
    assert counts.caught >= 0.6 * counts.toxic
    assert counts.wrong <= 0.05 * counts.clean


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (None, "x"), (2, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id bigint, toxic int")
    grammar = toxicity.learn(docs, labels)
    assert grammar.insults == {}
    assert all(0 <= r.s <= 1 for r in docs.select(toxicity.score(F.col("text"), grammar).alias("s")).collect())
    assert toxicity.learn(docs.limit(0), labels.limit(0)).insults == {}
