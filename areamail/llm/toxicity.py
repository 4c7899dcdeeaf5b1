"""Toxicity by a weighted grammar over clauses: insults and threats in the light of target, negation and quoting."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areamail.llm.common import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]+")

# Known words of each class, in English, German, French and Spanish.
INSULTS = ("idiot moron scum trash loser clown pathetic worthless disgusting stupid dumb imbecile "
           "dummkopf abschaum trottel crétin ordure minable estúpido basura imbécil").split()
THREATS = "kill hurt beat stab shoot destroy töten schlagen umbringen tuer frapper matar golpear".split()
TARGETS = "you your yourself they them he him she her du dich ihr euch sie tu toi vous te usted ustedes ellos".split()
NEGATIONS = "not never no nobody isn aren don doesn nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says called quoted wrote reported claimed sagte schrieb nannte dit écrit dijo escribió llamó".split()

NEGATED_WORDS = 3
STEM_LENGTHS = (4, 5, 6, 8)

# What a matched clause means before any label is seen. A threat without a target is mostly a figure of speech.
PATHS = {
    "insult": 0.8, "insult target": 0.95, "insult negated": 0.3, "insult target negated": 0.4,
    "insult report": 0.5, "insult target report": 0.6, "insult negated report": 0.2, "insult target negated report": 0.2,
    "threat target": 0.8, "threat": 0.05, "threat target negated": 0.2, "threat target report": 0.4,
}


@dataclass(frozen=True)
class Transducer:
    """Reads word classes; ``arcs`` maps (state, class) to the next state, and other classes keep the state.

    ``says`` gives the output of a state at the end of the clause.
    """

    arcs: dict
    says: dict
    start: str = "-"

    def step(self, state: str, symbol: str) -> str:
        return self.arcs.get((state, symbol), self.arcs.get((state, "*"), state))


def _negation() -> Transducer:
    """A negation covers the next few words; an insult or threat outside of its cover stands."""
    arcs = {}
    for core in ("insult", "threat"):
        arcs["-", core] = arcs["negated", core] = "stands"
    for left in range(1, NEGATED_WORDS + 1):
        arcs[f"covers {left}", "*"] = f"covers {left - 1}" if left > 1 else "-"
        for core in ("insult", "threat"):
            arcs[f"covers {left}", core] = "negated"
    for state in ("-", *(f"covers {n}" for n in range(1, NEGATED_WORDS + 1))):
        arcs[state, "negation"] = f"covers {NEGATED_WORDS}"
    return Transducer(arcs, {"negated": "negated"})


GRAMMAR = (
    Transducer({("-", "insult"): "insult", ("-", "threat"): "threat", ("threat", "insult"): "insult"},
               {"insult": "insult", "threat": "threat"}),
    Transducer({("-", "target"): "target"}, {"target": "target"}),
    _negation(),
    Transducer({("-", "report"): "report"}, {"report": "report"}),
)


def read_clause(symbols: list[str]) -> str:
    """The path of a clause through the composed transducers, such as ``insult target``; empty without a match."""
    states = tuple(t.start for t in GRAMMAR)
    for symbol in symbols:
        states = tuple(t.step(state, symbol) for t, state in zip(GRAMMAR, states))
    said = [t.says.get(state, "") for t, state in zip(GRAMMAR, states)]
    return " ".join(filter(None, said)) if said[0] else ""


@dataclass
class ToxicityModel:
    """Weights of insulting words and stems (a stem ends in ``*``) and of the grammar's paths."""

    insults: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 0.9))
    paths: dict[str, float] = field(default_factory=lambda: dict(PATHS))

    def __post_init__(self) -> None:
        self._known = {**dict.fromkeys(TARGETS, ("target", 0.0)), **dict.fromkeys(NEGATIONS, ("negation", 0.0)),
                       **dict.fromkeys(REPORTS, ("report", 0.0)), **dict.fromkeys(THREATS, ("threat", 1.0))}

    def classify(self, word: str) -> tuple[str, float]:
        """Class and weight of a lower-case word."""
        weight = max((self.insults.get(stem, 0.0) for stem in stems(word)), default=0.0)
        return ("insult", weight) if weight else self._known.get(word, ("other", 0.0))

    def clauses(self, text: str | None, cache: dict[str, tuple[str, float]]) -> Iterator[tuple[str, float]]:
        """(path, weight of its strongest word) of each matched clause of the whole text."""
        lowered = (text or "").lower()
        words = set(WORD.findall(lowered))
        for word in words:
            if word not in cache:
                cache[word] = self.classify(word)
        if any(cache[word][1] for word in words):
            for clause in CLAUSE_END.split(lowered):
                found = [cache.get(word) or self.classify(word) for word in WORD.findall(clause)]
                strongest = max((weight for _, weight in found), default=0.0)
                if strongest:
                    yield read_clause([symbol for symbol, _ in found]), strongest
        if len(cache) > 200_000:
            cache.clear()

    def score(self, text: str | None, cache: dict[str, tuple[str, float]]) -> float:
        """How toxic the strongest clause is, raised a little by the others according to their share of all clauses.

        So mild clauses never add up, however long the text is.
        """
        found = [weight * self.paths.get(path, 0.1) for path, weight in self.clauses(text, cache)]
        if not found:
            return 0.0
        strongest = max(found)
        others = (sum(found) - strongest) / max(len(found), len(CLAUSE_END.findall(text)))
        return 1 - (1 - strongest) * (1 - others / 2)


def stems(word: str) -> list[str]:
    """The word itself and its beginnings, marked with ``*``."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) >= n)]


def _learn_words(toxic: DataFrame, clean: DataFrame, least_contexts: int, least_share: float) -> dict[str, float]:
    """Words and stems that stand in toxic texts and hardly in clean ones.

    Support counts the different words before a stem rather than texts, so
    copies of one text count once.
    """
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = set()
            for text in batch["text"]:
                words = WORD.findall((text or "").lower())
                pairs.update((stem, before) for before, word in zip(["", *words], words) for stem in stems(word))
            yield pd.DataFrame(list(pairs), columns=["stem", "before"])

    seen = toxic.mapInPandas(contexts, "stem string, before string").distinct().groupBy("stem").count() \
        .where(F.col("count") >= least_contexts)
    support = {r["stem"]: r["count"] for r in seen.collect()}  # as many as the bounded sample has stems

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                words = WORD.findall((text or "").lower())
                counts.update({stem for word in set(words) for stem in stems(word)} & support.keys())
            yield pd.DataFrame(list(counts.items()), columns=["stem", "n"])

    harmless = {r["stem"]: r["n"] for r in clean.mapInPandas(uses, "stem string, n bigint").groupBy("stem")
                .agg(F.sum("n").alias("n")).collect()}
    shares = {stem: (n + 0.5) / (n + harmless.get(stem, 0) + 1) for stem, n in support.items()}
    return {stem: share for stem, share in shares.items() if share >= least_share}


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000, least_contexts: int = 6,
                   least_share: float = 0.9, trust: float = 4.0) -> ToxicityModel:
    """Word and path weights from at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL rows are left out). A
    known insult or a path starts from its given weight, which counts like
    ``trust`` labelled texts. Without labels the given weights stay.
    """
    sample = labelled_sample(documents, labels.where("toxic is not null").select("doc_id", "toxic"), sample_rows)
    toxic, clean = sample.where("toxic = 1"), sample.where("toxic = 0")
    learned = _learn_words(toxic, clean, least_contexts, least_share)
    model = ToxicityModel({**dict.fromkeys(INSULTS, 0.9), **learned})

    def paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, tuple[str, float]] = {}
        for batch in batches:
            counts = Counter((path, toxic) for text, toxic in zip(batch["text"], batch["toxic"])
                             for path in {path for path, _ in model.clauses(text, cache)})
            yield pd.DataFrame([(p, t, n) for (p, t), n in counts.items()], columns=["path", "toxic", "n"])

    counts = Counter()
    for row in sample.select("text", F.col("toxic").cast("int")).mapInPandas(paths, "path string, toxic int, n bigint") \
            .groupBy("path", "toxic").agg(F.sum("n").alias("n")).collect():
        counts[row["path"], row["toxic"]] = row["n"]
    weights = {path: (trust * given + counts[path, 1]) / (trust + counts[path, 0] + counts[path, 1])
               for path, given in {**{p: 0.1 for p, _ in counts}, **PATHS}.items()}
    return ToxicityModel(model.insults, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without ``text`` but with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only the text is read. NULL and empty texts score 0; repeated rows score
    alike; columns of ``docs`` with the names of added ones are replaced.
    """
    columns = [c for c in docs.columns if c not in ("text", "score", "predicted")]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, tuple[str, float]] = {}
        for batch in batches:
            scores = [model.score(text, cache) for text in batch["text"]]
            yield batch[columns].assign(score=scores, predicted=[int(s >= threshold) for s in scores])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*columns, "text").mapInPandas(score, f"{kinds}score double, predicted int")
