"""Toxicity by a weighted grammar of clauses.

Isolated words say little: "he called nobody an idiot" is no insult. Each clause
with an offensive word is read by finite-state transducers, one after the other:

* **insult**: a word that the labels show to be offensive,
* **threat**: a violent verb, which counts if someone addressed follows,
* **target**: an insult in a clause that addresses someone is aimed,
* **negation**: an offence shortly after a negation is denied,
* **reported speech**: an offence after a verb of saying is reported.

They are composed into one machine, which turns the words of a clause into the
kinds of its offences. What each kind says about a text is a weight learned from
labelled texts: seldom seen kinds keep close to the weight they start with. The
sum of a text's weights is its log-odds of being toxic.

Offensive words are learned too, as beginnings of words, so that rare endings
are known. One counts if it stands in toxic texts far too often for chance, given
how many beginnings were tried. Both steps use a bounded sample of the labels.

Odd input: a text that is null, empty or without offences gets the score of
texts without offences. Without toxic labels nothing is known to be offensive,
and only threats count. Labels that are neither 0 nor 1, or without ``doc_id``,
are not used.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import in_small_batches, saved, unused
from ledgerline.llm.words import SPACED, hash_words, mix, row_slices, shingle_hashes

#: Function words of English, German, French and Spanish that the grammar reads.
TARGETS = "you your yours yourself du dich dir dein deine euch euer tu toi te ton vous votre tú ti usted ustedes vosotros"
NEGATIONS = "not no never nobody nicht kein keine keinen niemand nie pas jamais aucun personne nunca nadie ningún"
SPEECH = "said says told called calls wrote writes quoted sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió"
THREATS = "kill hurt destroy stab shoot strangle töten umbringen verletzen erschießen tuer frapper blesser matar golpear herir"
CLASSES = {w: c for c, words in (("target", TARGETS), ("not", NEGATIONS), ("says", SPEECH), ("threat", THREATS)) for w in words.split()}
SYMBOLS = ["word", "target", "not", "says", "threat", "insult"]
REACH = 3  # words between a negation or a threat and what it applies to
#: The shares of toxic and of other texts that have a kind of offence, before labels are seen.
PRIORS = {
    "insult": (0.3, 0.02), "aimed insult": (0.3, 0.01), "denied insult": (0.05, 0.04), "reported insult": (0.05, 0.03),
    "threat": (0.1, 0.002), "denied threat": (0.01, 0.01), "reported threat": (0.01, 0.008),
}
PRIOR_TEXTS = 20
LUCK = 0.01  # how likely it may be that any beginning of words is taken for offensive by chance
FEW_TEXTS = 4  # too few to tell whether a beginning of words is offensive
_SENTENCE, _WORD = re.compile(r"[^.!?;\n]+"), re.compile(r"[^\W\d_]+")


class Transducer(NamedTuple):
    """``arcs`` lead from (state, symbol read) to (next state, symbol written).

    Where no arc is given, a symbol is written as it is and the state stays.
    """

    start: str
    arcs: dict[tuple[str, str], tuple[str, str]]

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        return self.arcs.get((state, symbol), (state, symbol))


def compose(first: Transducer, second: Transducer, symbols: Iterable[str]) -> Transducer:
    """The transducer that reads ``symbols`` as ``first`` does and passes on what that writes to ``second``."""
    start = f"{first.start}/{second.start}"
    arcs, open_, seen = {}, [(first.start, second.start)], {(first.start, second.start)}
    while open_:
        a, b = open_.pop()
        for symbol in symbols:
            after, between = first.step(a, symbol)
            then, written = second.step(b, between)
            arcs[f"{a}/{b}", symbol] = f"{after}/{then}", written
            if (after, then) not in seen:
                seen.add((after, then))
                open_.append((after, then))
    return Transducer(start, arcs)


def _within_reach(mark: str, acts: dict[str, str]) -> Transducer:
    """After ``mark``, for a few words, the symbols in ``acts`` are written as they say."""
    near = [f"{mark} {k}" for k in range(REACH + 1)] + ["far"]
    arcs = {(state, mark): (near[0], "word") for state in near}
    for state, later in zip(near, near[1:]):
        arcs |= {(state, s): (later, s) for s in ("word", "target", "says", "threat", "insult", "aimed insult") if s != mark}
        arcs |= {(state, s): ("far", written) for s, written in acts.items()}
    return Transducer("far", arcs)


def clause_grammar() -> Transducer:
    """All transducers in one: from classes of words to kinds of offences."""
    threat = _within_reach("threat", {"target": "menace"})
    aimed = Transducer("general", {("general", "target"): ("aimed", "word"), ("aimed", "insult"): ("aimed", "aimed insult")})
    negation = _within_reach("not", {"insult": "denied insult", "aimed insult": "denied insult", "menace": "denied threat"})
    told = {s: f"reported {s.split()[-1]}" for s in ("insult", "aimed insult")} | {"menace": "reported threat"}
    speech = Transducer("own", {("own", "says"): ("told", "word")} | {("told", s): ("told", written) for s, written in told.items()})
    plain = Transducer("", {("", "menace"): ("", "threat")} | {("", s): ("", "word") for s in SYMBOLS if s != "insult"})
    out = threat
    for nxt in (aimed, negation, speech, plain):
        out = compose(out, nxt, SYMBOLS)
    return out


class OffenceFinder:
    """Finds the kinds of offences in texts.

    ``stems`` begin offensive words, or are whole words with a blank at the end.
    Their values tell how many a text must have for any of them to count.
    """

    def __init__(self, stems: dict[str, int]):
        self.grammar, self.words = clause_grammar(), ahocorasick.Automaton()
        for word, times in (dict.fromkeys((w + " " for w in THREATS.split()), 1) | stems).items():
            bare = word.rstrip(" ")
            self.words.add_word(bare, (bare, word != bare and self.words.get(bare, (bare, True))[1], times))
        self.words.make_automaton()

    def kinds(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        met: dict[tuple[str, int], list[int]] = {}
        for end, (stem, is_whole, times) in self.words.iter(text):
            start = end + 1 - len(stem)
            if not (start and text[start - 1].isalpha()) and not (is_whole and text[end + 1 : end + 2].isalpha()):
                met.setdefault((stem, times), []).append(start)
        hits = {start for (_, times), starts in met.items() if len(starts) >= times for start in starts}
        found: set[str] = set()
        places = sorted(hits)
        for sentence in _SENTENCE.finditer(text) if hits else ():
            at = bisect_left(places, sentence.start())
            if at < len(places) and places[at] < sentence.end():
                found |= self._read(_WORD.finditer(text, sentence.start(), sentence.end()), hits)
        return found

    def _read(self, words: Iterable[re.Match], hits: set[int]) -> set[str]:
        state, found = self.grammar.start, set()
        for word in words:
            symbol = CLASSES.get(word[0]) or ("insult" if word.start() in hits else "word")
            state, written = self.grammar.step(state, symbol)
            found.add(written)
        return found - {"word"}


class ToxicityModel(NamedTuple):
    stems: dict[str, int]
    weights: dict[str, float]
    base: float


def labelled_sample(docs: DataFrame, labels: DataFrame, train_rows: int, seed: int = 1) -> DataFrame:
    """At most about ``train_rows`` labelled texts, a quarter of them toxic; of near copies one stays."""
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("toxic"))
    sizes = dict(labels.groupBy("toxic").count().collect())
    shares = {k: min(1.0, train_rows * part / n) for (k, part), n in zip(((0, 0.75), (1, 0.25)), (sizes.get(0, 1), sizes.get(1, 1)))}
    chosen = F.broadcast(labels.sampleBy("toxic", shares, seed))  # train_rows, about

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in row_slices(whole, "text")):
            runs = shingle_hashes(hash_words(batch["text"], SPACED), 3)
            for i, name in enumerate(sketches):  # near copies have most of these smallest hashes in common
                least = np.minimum.reduceat(np.append(mix(runs.hashes + np.uint64(i)), np.uint64(0)), runs.bounds[:-1])
                batch = batch.append_column(name, pa.array(np.where(runs.counts > 0, least, 0).view(np.int64)))
            yield batch

    sketches = ["sketch_0", "sketch_1", "sketch_2"]
    texts = in_small_batches(docs).select("doc_id", "text").where("text is not null").join(chosen, F.col("doc_id") == F.col("_labelled"))
    found = texts.select("text", "toxic").mapInArrow(sketch, "text string, toxic int, " + ", ".join(f"{s} long" for s in sketches))
    for s in sketches:
        found = found.dropDuplicates(["toxic", s])
    return saved(found.select("text", "toxic"), "labelled-texts")


def offensive_stems(labelled: DataFrame) -> dict[str, int]:
    """Beginnings of words that stand in toxic texts far more often than chance allows.

    Each comes with the number of times that a text must have it: 2 where a single
    one may be an innocent word.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    starts = [F.transform(F.filter("words", lambda w: F.length(w) >= k), lambda w: F.substring(w, 1, k)) for k in range(3, 9)]
    stems = F.sort_array(F.flatten(F.array(*starts, F.transform("words", lambda w: F.concat(w, F.lit(" "))))))
    again = F.filter("stems", lambda s, i: s == F.try_element_at("stems", i + 2))
    times = lambda n, found: F.transform(F.array_distinct(found), lambda s: F.struct(F.lit(n).alias("times"), s.alias("stem")))
    listed = labelled.select("toxic", words.alias("words")).select("toxic", stems.alias("stems"))
    tried = listed.select("toxic", F.explode(F.concat(times(1, F.col("stems")), times(2, again))).alias("s")).groupBy("s.times", "s.stem")
    tried = saved(tried.agg(F.sum("toxic").alias("bad"), F.count("*").alias("texts")).where(F.col("texts") > FEW_TEXTS), "word-beginnings")
    toxic, texts = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < texts:
        return {}
    # The log-probability that chance alone finds so many toxic texts (Chernoff's bound).
    p, share = F.col("bad") / F.col("texts"), toxic / texts
    unlikely = F.col("texts") * (p * F.log(p / share) + F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - share))).otherwise(0.0))
    good = tried.where((F.col("bad") > 0) & (p > 0.9) & (unlikely > math.log(max(1, tried.count()) / LUCK)))
    found: dict[int, dict[str, int]] = {1: {}, 2: {}}
    for row in good.collect():  # their number is bounded by the sample
        found[row["times"]][row["stem"]] = row["bad"]
    once, twice = (_most_telling(found[n]) for n in (1, 2))
    for stem in twice:  # once is enough, unless it finds less
        longer = [s for s in once if s.startswith(stem[:3]) and (s.startswith(stem) or stem.startswith(s))]
        if max((found[1][s] for s in longer), default=0) < 0.9 * found[2][stem]:
            once = [s for s in once if s not in longer]
            found[1][stem] = -1
    return dict.fromkeys(once, 1) | {s: 2 for s in twice if found[1].get(s) == -1}


def _most_telling(found: dict[str, int]) -> list[str]:
    """The longest beginning where most words with a shorter one have it; whole words where no beginning will do."""
    starts = {s: n for s, n in found.items() if not s.endswith(" ")}
    vague = {s[:k] for s, n in starts.items() for k in range(3, len(s)) if n >= 0.9 * starts.get(s[:k], math.inf)}
    kept: set[str] = set()
    for stem in sorted(found.keys() - vague, key=lambda s: (s.endswith(" "), len(s))):
        if not any(stem[:k] in kept for k in range(3, len(stem))):
            kept.add(stem)
    return sorted(kept)


def fit_toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = 10_000) -> ToxicityModel:
    """Learn from about ``train_rows`` of ``labels`` (``doc_id, toxic``) and their texts in ``docs``."""
    labelled = labelled_sample(docs, labels, train_rows)
    stems = offensive_stems(labelled)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = OffenceFinder(stems)
        for batch in batches:
            rows = [(t, k) for t, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()) for k in ["", *finder.kinds(text)]]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.string())], ["toxic", "kind"])

    counts = {(t, k): n for t, k, n in labelled.mapInArrow(read, "toxic int, kind string").groupBy("toxic", "kind").count().collect()}
    bad, good = counts.get((1, ""), 0), counts.get((0, ""), 0)
    all_bad, all_good = (labels.where(F.col("toxic") == t).count() for t in (1, 0))
    weights, base = {}, math.log((all_bad + 1) / (all_good + 9))
    for kind, (of_bad, of_good) in PRIORS.items():
        p = (counts.get((1, kind), 0) + PRIOR_TEXTS * of_bad) / (bad + PRIOR_TEXTS)
        q = (counts.get((0, kind), 0) + PRIOR_TEXTS * of_good) / (good + PRIOR_TEXTS)
        base += math.log((1 - p) / (1 - q))
        weights[kind] = math.log(p / q) - math.log((1 - p) / (1 - q))
    return ToxicityModel(stems, weights, base)


def score_toxicity(rows: DataFrame, model: ToxicityModel, text: str = "text") -> tuple[DataFrame, str]:
    """``rows`` with an added struct column, whose name is returned too: ``score`` from 0 to 1 and the ``offences`` found."""
    out = unused(rows, "toxicity")

    @F.arrow_udf("struct<score: double, offences: array<string>>")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = OffenceFinder(model.stems)
        for batch in texts:
            kinds = [sorted(finder.kinds(t.as_py())) for t in batch]
            scores = [1 / (1 + math.exp(-model.base - sum(model.weights[k] for k in found))) for found in kinds]
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(kinds, pa.list_(pa.string()))], ["score", "offences"])

    return in_small_batches(rows).withColumn(out, score(F.col(text))), out
