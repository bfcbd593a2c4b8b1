"""Language identification on held-out sentences."""

from __future__ import annotations

import random

from rows import documents

from tallyroll.llm.language import UNDETERMINED, identify, keep_identified, train

WORDS = {
    "en": "the of and to in is that for it was with his they this have from which there been".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine auch".split(),
    "fr": "le de un être et à il avoir ne je son que se qui ce dans en du elle au pour pas".split(),
}


def sentences(spark, seed: int, count: int):
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        lang = draw.choice(sorted(WORDS))
        rows.append((i, " ".join(draw.choices(WORDS[lang], k=draw.randint(6, 30))), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    model = train(sentences(spark, 1, 300))
    unseen = sentences(spark, 2, 200)
    found = identify(unseen, model).join(unseen, "doc_id")
    assert found.filter("lang_pred = lang").count() >= 196
    assert found.filter("score < 0 OR score > 1").count() == 0


def test_texts_without_letters_have_no_language(spark):
    model = train(sentences(spark, 1, 60))
    docs = documents(spark, [None, "", "12 + 3 = 15!", "the of and", "the of and"])
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(docs, model).collect()}
    assert [found[i] for i in range(3)] == [(UNDETERMINED, 0.0)] * 3
    assert found[3] == found[4] and found[3][0] == "en"
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4]


def test_nothing_to_learn(spark):
    model = train(sentences(spark, 1, 5).limit(0))
    assert identify(documents(spark, ["the"]), model).first()["lang_pred"] == UNDETERMINED


def test_documents_of_chosen_languages_stay_with_their_language_filled_in(spark):
    model = train(sentences(spark, 1, 300))
    docs = sentences(spark, 3, 90).selectExpr("doc_id", "text", "lang AS truth", "CAST(NULL AS string) AS lang")
    kept = keep_identified(docs, model, languages={"de", "fr"}).collect()
    assert len(kept) > 40 and sum(r["lang"] == r["truth"] for r in kept) >= len(kept) - 2
    assert {r["lang"] for r in kept} == {"de", "fr"}


def test_every_language_is_learned(spark):
    rows = [(i, f"{chr(0x4e00 + i % 400)} " * 20, f"l{i % 400:03}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify(docs, train(docs)).join(docs, "doc_id")
    assert found.filter("lang_pred = lang").count() == 800
