"""Classifiers, fingerprints, URL filter and archives, on rows made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickstats.llm import fingerprints, quality, toxicity, urls, warc


@pytest.fixture(scope="module")
def labelled(spark):
    """Prose is good; symbol soup is bad. Toxic prose holds one of two invented insults."""
    pick, rows = random.Random(2), []
    for i in range(900):
        words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 8))) for _ in range(60)]
        good, toxic = i % 5 > 0, i % 7 == 0
        if toxic:
            words[pick.randrange(60)] = pick.choice(["grumbolt", "snorfle"])
        rows.append((i, " ".join(words) + "." if good else "$$ ".join(words), int(good), int(toxic)))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, g, x) for i, _, g, x in rows if i % 2], "doc_id long, quality int, toxic int")
    return docs, labels, {i: (g, x) for i, _, g, x in rows}


def test_quality_of_unlabelled_documents(labelled):
    docs, labels, truth = labelled
    model = quality.learn_quality(docs, labels)
    scores = quality.score_quality(docs, model).collect()
    held_out = [r for r in scores if r.doc_id % 2 == 0]
    assert sum((r.score >= 0.5) == truth[r.doc_id][0] for r in held_out) > 0.95 * len(held_out)
    assert quality.keep_good(docs, model).count() == sum(r.score >= 0.5 for r in scores)


def test_toxicity_of_unlabelled_documents(labelled):
    docs, labels, truth = labelled
    scores = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels)).collect()
    held_out = [r for r in scores if r.doc_id % 2 == 0]
    assert sum((r.score >= 0.5) == truth[r.doc_id][1] for r in held_out) > 0.97 * len(held_out)


def test_classifiers_without_labels_or_text(spark, labelled):
    _, labels, _ = labelled
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "x" * 100_000)], "doc_id long, text string")
    assert quality.learn_quality(docs, labels.limit(0)) is None
    assert [r.score for r in quality.score_quality(docs, None).collect()] == [1.0] * 3
    lexicon = toxicity.learn_lexicon(docs, labels.limit(0))
    assert all(0 < r.score < 0.5 for r in toxicity.score_toxicity(docs, lexicon).collect())


def test_grammar_weighs_clauses():
    lexicon = toxicity.ToxicLexicon({"fool": 2.0, toxicity.THREAT: 4.0}, -2.0)
    weigh = lambda text: round(toxic, 3) if (toxic := toxicity.toxic_evidence(text, lexicon)) else 0
    assert weigh("A fool.") == 2.0
    assert weigh("You fool!") == 2.6
    assert weigh("He is not a fool") == 1.3
    assert weigh("He said: fool") == 2.0
    assert weigh("She wrote fool") == 1.56
    assert weigh("I will kill you") == 4.0
    assert weigh("Time to kill. You see") == 0
    assert weigh("Kill or destroy") == weigh("He hurt his knee") == 0
    assert weigh("They kill or destroy you") == 4.0


@pytest.mark.parametrize("clean", ["Smoking can kill you.", "Time to go."])
def test_threats_weigh_what_labels_say(spark, clean):
    """Made-up documents: toxic ones threaten, and clean ones may use the same words."""
    rows = [(i, f"Report {i}. " + ("I will kill you." if i % 3 == 0 else clean), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert (toxicity.THREAT in lexicon.weights) == ("kill" not in clean)
    new = spark.createDataFrame([(1, "Smoking can kill you."), (2, "A fall may hurt you.")], "doc_id long, text string")
    scores = [r.score for r in toxicity.score_toxicity(new, lexicon).orderBy("doc_id").collect()]
    assert [score >= 0.5 for score in scores] == ["kill" not in clean] * 2


def test_fingerprints_compare_texts(spark):
    pick = random.Random(4)
    words = [str(pick.randint(0, 10**6)) for _ in range(400)]
    texts = [" ".join(words), " ".join(words[:380]), " ".join(words[::-1]), None, "", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fingerprints.fingerprint_documents(docs).collect()
    prints = {r.doc_id: {r.fingerprint[i : i + 16] for i in range(0, len(r.fingerprint), 16)} for r in rows}
    assert len(prints[0] & prints[1]) > 50
    assert not prints[0] & prints[2]
    assert prints[3] == prints[4] != prints[5]


def test_fingerprints_compare_texts_without_spaces(spark):
    letters = "".join(random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=60))
    rows = spark.createDataFrame([(letters, letters[:30] + "0123456789" * 3)], "a string, b string")
    for name in ("a", "b"):
        rows = fingerprints.with_fingerprint(rows, F.col(name), f"{name}_hashes")
    assert 0.1 < rows.select(fingerprints.likeness(F.col("a_hashes"), F.col("b_hashes"))).first()[0] < 0.6


@pytest.mark.parametrize("buckets", [1, 4, 50])
def test_next_row_by_falling_id(spark, buckets):
    ids = random.Random(1).sample(range(-500, 500), 60)
    rows = fingerprints.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), ["text"], buckets)
    order = sorted(ids, reverse=True)
    assert {r.doc_id: int(r.next_text) for r in rows.collect()} == dict(zip(order, [*order[1:], order[0]]))


def test_pieces_are_twelve_characters(spark):
    texts = ["", "a", "12345678", "123456789", "a\nb\tc 🙂🙂 漢字 end", "🙂" * 12]
    rows = fingerprints.with_pieces(spark.createDataFrame([(t,) for t in texts], "text string"), F.col("text"), "pieces")
    for row in rows.collect():
        text = row.text.replace("\n", " ").replace("\t", " ")
        wanted = [text[i : i + 12] for i in range(max(len(text) - 11, 1))]
        hashes = spark.createDataFrame([(wanted,)], "wanted array<string>").select(F.transform("wanted", lambda w: F.xxhash64(w)))
        assert row.pieces == hashes.first()[0]


def test_fingerprints_keep_the_smallest_closed_syncmers(spark):
    pick = random.Random(2)
    texts = ["", "12345678", "123456789", "12345678x", "ab" * 900, "é" * 700 + "".join(pick.choices("abcdef", k=70))]
    texts += ["".join(pick.choices("ab é🙂", k=n)) for n in (12, 13, 14, 15, 40, 900, 5000)]
    rows = fingerprints.with_pieces(spark.createDataFrame([(t,) for t in texts], "text string"), F.col("text"), "pieces")
    rows = rows.withColumn("whole", F.xxhash64("pieces"))
    for row in fingerprints.with_syncmers(rows, "pieces", "found").collect():
        runs = [row.pieces[i : i + 3] for i in range(len(row.pieces) - 2)]
        closed = {min(run) for run in runs if min(run) in (run[0], run[2])}
        assert row.found == sorted(closed or {row.whole})[:64]
    assert rows.select("whole").distinct().count() == len(texts)


def test_short_texts_without_syncmers_compare(spark):
    pick = random.Random(3)
    texts = [("".join(pick.choices("abcdefghij", k=n)),) for n in range(9, 18) for _ in range(20)]
    rows = fingerprints.with_fingerprint(spark.createDataFrame(texts, "text string"), F.col("text"), "hashes")
    alike = fingerprints.likeness(F.col("hashes"), F.col("hashes"))
    assert {r[0] for r in rows.select(alike).collect()} == {1.0}
    assert rows.select("hashes").distinct().count() == len(set(texts))


def test_next_row_derives_columns_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        calls.add(1)
        return text * 2

    rows = spark.createDataFrame([(i, str(i)) for i in range(200)], "doc_id long, text string")
    found = fingerprints.with_next(rows, ["double"], 4, lambda rows: rows.withColumn("double", counted("text")))
    assert {r.doc_id: r.next_double for r in found.collect()} == {i: str((i - 1) % 200) * 2 for i in range(200)}
    assert calls.value <= 204


def test_rules_and_templates(spark):
    rows = [f"http://A.shop.net/es/{i}" for i in range(40)] + [f"http://a.shop.net/en/{i}?x" for i in range(40)]
    rows += ["https://www.example.com/en/1", "http://example.com/en/1#x", "http://example.com", "no url", None]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/1": "block"}
    found = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule) == ("a.shop.net", "/es/0", None)
    assert [found[i].rule for i in range(80, 85)] == ["www.example.com/en/", "example.com/en/", None, None, None]
    assert [found[i].verdict for i in (1, 41, 80, 81, 84)] == ["block", "allow", "allow", "block", "allow"]
    strict = urls.judge_urls(pages, rules | {"net/es/": "block"}).collect()
    assert {r.verdict for r in strict if r.path.startswith("/en/") and r.host == "a.shop.net"} == {"allow"}


def test_archives_round_trip_in_small_splits(spark, tmp_path):
    pick = random.Random(6)
    # The magic bytes of gzip inside a page must not start a record.
    pages = [None, "", "short", "short", "x" * 5000, "x" * 5000, "é\r\n\r\n\x1f" * 400]
    pages += ["".join(chr(pick.randint(1, 255)) for _ in range(3000)) for _ in range(30)]
    rows = [(i, f"http://a/{i}\r\nX: y", html) for i, html in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = f"file://{tmp_path}/warc"
    files = warc.write_archives(frame, folder)
    read = {int(r.record_id[9:]): r for r in warc.read_archives(spark, folder, files, split=777).collect()}
    assert len(read) == len(pages)
    for i, html in enumerate(pages):
        payload = (html or "").encode()
        assert (read[i].payload_bytes, read[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (read[i].record_type, read[i].refers_to) == (("revisit", "urn:page:5") if i == 4 else ("response", None))
    assert warc.read_archives(spark, folder, []).count() == 0
