"""Language identification on texts of invented languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tickstats.llm import language

SYLLABLES = {"aa": ["ba", "na", "ko", "ti", "mu"], "bb": ["sch", "ück", "ent", "ber", "ig"], "cc": ["ño", "que", "lla", "ción", "es"]}


def text_in(lang, pick, words=40):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    pick = random.Random(3)
    rows = [(i, text_in(lang, pick), lang, 1.0) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    rows += [(None, None, "aa", 1.0), (900, "never learnt", None, 1.0), (901, "1234 !", "dd", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    return language.learn_languages(docs, sample=50, clusters=3)


def test_languages_of_new_texts(spark, model):
    pick = random.Random(4)
    rows = [(i, text_in(lang, pick), lang) for i, lang in enumerate(sorted(SYLLABLES) * 40)]
    told = language.tell_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()
    assert [r.lang for r in sorted(told)] == [row[2] for row in rows]
    assert sum(r.accepted for r in told) > 0.9 * len(told) and all(0 <= r.score <= 1 for r in told)


def test_odd_texts(spark, model):
    texts = [None, "", "12 !?", "x", "zzyzx wvvwx xyzzy", text_in("bb", random.Random(5), 60_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    told = sorted(language.tell_languages(docs, model).collect())
    assert [(r.lang, r.score, r.accepted) for r in told[:3]] == [("und", 0, False)] * 3
    assert told[3].lang in SYLLABLES and told[4].lang in SYLLABLES and not told[4].accepted
    assert told[5].lang == "bb"
    assert language.tell_languages(docs.limit(0), model).count() == 0
    assert language.learn_languages(docs.selectExpr("*", "string(null) as lang")) is None
    assert {r.lang for r in language.tell_languages(docs, None).collect()} == {"und"}


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = text_in("cc", random.Random(6), 500)
    counted = lambda: [x.tolist() if isinstance(x, np.ndarray) else x for x in next(language.text_grams(pa.array([text])))]
    at_once = counted()
    monkeypatch.setattr(language, "PIECE", 100)
    assert counted() == at_once
