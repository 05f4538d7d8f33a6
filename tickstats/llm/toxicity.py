"""Toxicity by a weighted finite-state grammar over clauses.

Words are first read as symbols: an insult (with its weight), a threat, a
target, a negation, a reporting verb, or any other word. Small transducers then
rewrite the symbols of a clause and weigh each rewriting: an insult aimed at
someone counts more, one that is denied or only reported counts less, and a
threat counts once it has a target. The transducers are composed into one table,
so a clause is scored in a single pass.

Which words insult, and how much, is learnt from labelled documents, as is what a
threat weighs; words of the other kinds are listed here."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.llm.columns import flat_bytes, id_and_text, with_id

#: Words of each kind in English, French, German and Spanish.
THREATS = "kill hurt destroy smash stab shoot strangle tuer frapper détruire töten schlagen vernichten matar golpear destruir"
TARGETS = "you your yours he she him her they them vous toi tes ton du dich dir euch ihr tú ti usted ustedes"
NEGATIONS = "not no never isn't aren't don't pas jamais nicht kein keine nie nunca jamás"
REPORTS = "said says called wrote quoted claimed disait écrit appelé sagte schrieb nannte dijo escribió llamó"
LISTED = {
    word: kind
    for kind, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
    for word in words.split()
}
SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
#: The lexicon's entry for a threat with a target. It can't be a word.
THREAT = "!threat"
STEMS = (4, 5, 6)

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256), 39]] = True


@dataclass(frozen=True)
class Transducer:
    """arcs[state, symbol] = (next state, symbol written, factor). Where no arc is
    given, the symbol is copied and the state goes to `rest` (by default it stays)."""

    start: object
    arcs: dict
    rest: dict = field(default_factory=dict)

    def step(self, state: object, symbol: str) -> tuple[object, str, float]:
        return self.arcs.get((state, symbol)) or (self.rest.get(state, state), symbol, 1.0)

    def then(self, other: Transducer) -> Transducer:
        """The composition: `other` reads what this one writes."""
        start = (self.start, other.start)
        arcs, found = {}, [start]
        for state in found:
            for symbol in SYMBOLS:
                mine, written, factor = self.step(state[0], symbol)
                theirs, out, more = other.step(state[1], written)
                arcs[state, symbol] = ((mine, theirs), out, factor * more)
                if (mine, theirs) not in found:
                    found.append((mine, theirs))
        return Transducer(start, arcs)


#: A negation reaches the next three words, a reporting verb the rest of its clause.
DENIED = Transducer(
    0,
    {(n, "negation"): (3, "other", 1.0) for n in range(4)}
    | {(n, kind): (n - 1, kind, 0.5) for n in (1, 2, 3) for kind in ("insult", "threat")},
    {3: 2, 2: 1, 1: 0},
)
REPORTED = Transducer(
    "own",
    {("own", "report"): ("told", "other", 1.0)} | {("told", kind): ("told", kind, 0.6) for kind in ("insult", "threat")},
)
AIMED = Transducer(
    "nobody",
    {("nobody", "target"): ("someone", "other", 1.0), ("someone", "insult"): ("someone", "insult", 1.3)},
)
#: A threat is written where its target follows; without one it is like any other word.
THREATENED = Transducer(
    "calm",
    {
        ("calm", "threat"): ("verb", "other", 1.0),
        ("verb", "threat"): ("verb", "other", 1.0),
        ("verb", "target"): ("calm", "threat", 1.0),
    },
)
GRAMMAR = THREATENED.then(DENIED).then(REPORTED).then(AIMED)


@dataclass(frozen=True)
class ToxicLexicon:
    """Weights (log odds) of insulting words, of stems, written with a final `*`, and of THREAT, and
    the log odds of a toxic document."""

    weights: dict[str, float]
    prior: float

    def entry(self, word: str) -> str | None:
        """The heaviest entry that a lower-case word matches."""
        matches = [term for term in terms(word) if term in self.weights]
        return max(matches, key=self.weights.__getitem__) if matches else None


def terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if n < len(word))]


def _parts(word: str) -> list[str]:
    """The words in a run of letters, apostrophes and non-ASCII signs."""
    return [word] if word.isalpha() else _WORD.findall(word)


def toxic_evidence(text: str, lexicon: ToxicLexicon) -> float:
    """The summed weight of a text's matched clauses; an entry counts once, where it weighs most."""
    best: dict[str, float] = {}
    for clause in _CLAUSE.split(text.lower()):
        state = GRAMMAR.start
        for word in _WORD.findall(clause):
            entry = lexicon.entry(word)
            symbol = "insult" if entry else LISTED.get(word, "other")
            state, written, factor = GRAMMAR.step(state, symbol)
            if written == "insult" and entry:
                best[entry] = max(best.get(entry, 0.0), factor * lexicon.weights[entry])
            elif written == "threat":
                best[THREAT] = max(best.get(THREAT, 0.0), factor * lexicon.weights.get(THREAT, 0.0))
    return sum(best.values())


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of all texts, and for each occurrence its word and its row."""
    data, starts = flat_bytes(texts)
    letter = np.concatenate(([False], _LETTER[data], [False]))
    row_start = np.zeros(len(data) + 1, bool)
    row_start[starts] = True
    begins = np.flatnonzero(letter[1:] & (~letter[:-1] | row_start))
    if not len(begins):
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A piece runs to the next word, so what follows the letters is cut off after encoding.
    ends = np.flatnonzero(letter[:-1][1:] & (~letter[2:] | row_start[1:])) + 1
    edges = np.column_stack((begins, ends)).ravel()
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    coded = pieces.take(pa.array(np.arange(0, len(edges) - 1, 2))).dictionary_encode()
    words = [word.decode("utf-8", "replace").lower() for word in coded.dictionary.to_pylist()]
    return words, coded.indices.to_numpy(), np.searchsorted(starts, begins, side="right") - 1


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    usable: Column | None = None,
    sample: int = 5_000,
    least: float = 1.0,
    most_terms: int = 50_000,
) -> ToxicLexicon:
    """Learns from at most `sample` toxic and twice as many clean labelled documents.

    A word or stem enters with the log ratio of its document frequencies in the
    two, less one standard error, if even three errors less it is `least` or more. Threats with a
    target count as one more term, so they weigh nothing where clean documents have them as often. Of
    more than `most_terms` terms, the surest enter. `usable`, a condition
    on the id column, keeps documents out of training. Without toxic labels the
    lexicon is empty."""
    usable = F.lit(True) if usable is None else usable
    known = labels.filter(usable).select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic")).dropna()
    known = known.groupBy("id").agg(F.max("toxic").alias("toxic"))
    all_rows, toxic_rows = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = math.log((toxic_rows + 1) / (all_rows - toxic_rows + 9))
    if not toxic_rows:
        return ToxicLexicon({}, prior)
    pick = lambda rows, n: rows.orderBy(F.xxhash64("id"), "id").limit(n)
    # At most three times `sample` ids, so a broadcast holds them at any size of docs.
    picked = pick(known.filter("toxic = 1"), sample).union(pick(known.filter("toxic = 0"), 2 * sample))
    rows = id_and_text(docs, id_column, text_column).join(F.broadcast(picked), F.col("doc_id") == F.col("id"))

    threats, only_threats = set(THREATS.split()), ToxicLexicon({THREAT: 1.0}, prior)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            words, word, row = _words(batch.column("text"))
            labels_of = batch.column("toxic").to_pylist()
            found[0][""] += labels_of.count(0)
            found[1][""] += labels_of.count(1)
            split = [[term for part in _parts(w) for term in terms(part)] for w in words]
            pairs = np.unique(row * max(len(words), 1) + word)
            for of, group in zip(*_runs(pairs // max(len(words), 1), pairs % max(len(words), 1)), strict=True):
                present = {term for i in group.tolist() for term in split[i]}
                if not threats.isdisjoint(present) and toxic_evidence(batch.column("text")[of].as_py(), only_threats):
                    present.add(THREAT)
                found[labels_of[of]].update(present)
        both = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(both, pa.string()), *(pa.array([c[t] for t in both], pa.int64()) for c in found)], ["term", "clean", "toxic"]
        )

    counts = rows.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        count, "term string, clean long, toxic long"
    )
    counts = counts.groupBy("term").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t")).filter("t > 1 or term = ''")
    sizes = counts.filter("term = ''").first()
    if sizes is None or not sizes["t"]:
        return ToxicLexicon({}, prior)
    ratio = F.log((F.col("t") + 0.5) / (sizes["t"] + 1)) - F.log((F.col("c") + 0.5) / (sizes["c"] + 1))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    kept = counts.filter("term != ''").select("term", (ratio - error).alias("weight"), (ratio - 3 * error).alias("sure"))
    heaviest = kept.filter(F.col("sure") >= least).orderBy(F.desc("sure"), "term").limit(most_terms).collect()
    return ToxicLexicon({row["term"]: row["weight"] for row in heaviest}, prior)


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Sorted keys without repeats, and the values of each."""
    if not len(keys):
        return [], []
    edges = np.flatnonzero(np.diff(keys)) + 1
    return keys[np.concatenate(([0], edges))].tolist(), np.split(values, edges)


def score_toxicity(
    docs: DataFrame, lexicon: ToxicLexicon, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; above 0.5 means toxic.

    Texts without a match, empty and null ones among them, score as the prior.
    Repeated rows and null ids are scored like any other."""
    rows = id_and_text(docs, id_column, text_column)
    tells = lambda word: LISTED.get(word) == "threat" or lexicon.entry(word) is not None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            words, word, row = _words(texts)
            telling = np.array([any(map(tells, _parts(w))) for w in words], bool)
            evidence = np.zeros(len(texts))
            for i in np.unique(row[telling[word]]).tolist() if len(words) else []:
                evidence[i] = toxic_evidence(texts[i].as_py(), lexicon)
            scores = 1 / (1 + np.exp(-np.clip(lexicon.prior + evidence, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return rows.mapInArrow(score, with_id(rows, "score double"))
