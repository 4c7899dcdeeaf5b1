"""Quality rules learned as a decision list of threshold conjunctions, applied as one Spark expression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areamail.llm.common import labelled_sample, written

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _bind(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_positions(windows: Column) -> Column:
    """Positions of the ``windows`` (hashes) that occur twice or more, in order.

    Sorted by hash, equal windows are neighbours.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    repeated = _bind(placed, lambda s: F.filter(
        s, lambda x, i: (x["hash"] == F.get(s, i + 1)["hash"]) | (x["hash"] == F.get(s, i - 1)["hash"])))
    return F.sort_array(F.transform(repeated, lambda x: x["place"]))


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more; most texts have none and end at the first test."""
    n = F.size(words)
    windows = _bind(F.transform(words, lambda word: F.xxhash64(word)), lambda h: F.transform(
        F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))))
    none = F.lit(0).cast("long")
    return F.when(n < 4, none).otherwise(_bind(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), none).otherwise(_covered(_repeated_positions(w)))))


def _covered(positions: Column) -> Column:
    """Words covered by three-word windows that start at the sorted ``positions``."""
    return _bind(positions, lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, step: total + step))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds word, symbol and repetition counts of the whole text; the text column is dropped.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of
    ``SYMBOLS``; ``n_dup_lines``: lines with a word that equal an earlier line;
    ``n_repeat_words``: words in three-word windows that stand twice or more;
    ``n_distinct_words``. A NULL text has no words and counts 0 throughout.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words, lines = F.col("_words"), F.col("_lines")
    bare = body
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    parts = docs.withColumns({
        "_words": F.array_remove(F.split(body, SPACE), ""),
        "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)),
        "n_symbols": (F.length(body) - F.length(bare)).cast("long"),
    }).drop(text)
    joined = F.array_join(words, "")
    return parts.withColumns({
        # The row number keeps a later filter on the counts from being moved below them, where each use counts anew.
        "n_words": F.when(F.monotonically_increasing_id() >= 0, F.size(words).cast("long")),
        "word_chars": F.length(joined).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _repeat_words(words),
        "n_distinct_words": F.size(F.array_distinct(words)).cast("long"),
    }).drop("_words", "_lines")


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))


# Measures that rules may test, each computed from the counts of text_statistics.
MEASURES = {
    "words": lambda: F.col("n_words").cast("double"),
    "mean_word_length": lambda: _share("word_chars", "n_words"),
    "symbols_per_word": lambda: _share("n_symbols", "n_words"),
    "duplicate_lines_per_word": lambda: _share("n_dup_lines", "n_words"),
    "repeated_share": lambda: _share("n_repeat_words", "n_words"),
    "distinct_share": lambda: _share("n_distinct_words", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    """One threshold test on a measure."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = MEASURES[self.measure]()
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that marks a text as poor."""

    conditions: tuple[Condition, ...]

    def column(self) -> Column:
        test = F.lit(True)
        for condition in self.conditions:
            test = test & condition.column()
        return test

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1, or NULL: the decision list as one expression."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(rule.column(), F.lit(number)).otherwise(found)
    return found


def _edges_below(measure: str, edges: list[float]) -> Column:
    """How many of the ``edges`` lie below the measure; one comparison, so plans stay small for any number of edges."""
    return F.size(F.filter(F.lit(edges).cast("array<double>"), lambda edge: F.col(measure) > edge))


def _counts(stats: DataFrame, bins: int) -> dict[str, list[tuple[float, int, int]]]:
    """For each measure, (upper edge, poor rows, good rows) of up to ``bins`` equal-sized value ranges.

    Two aggregates over the labelled rows: quantile edges, then counts by range.
    """
    names = list(MEASURES)
    cuts = stats.agg(*(F.percentile_approx(n, [k / bins for k in range(1, bins)], 10000).alias(n) for n in names)).first()
    edges = {n: sorted(set(cuts[n] or [])) for n in names}
    ranges = F.explode(F.array(*(F.struct(F.lit(n).alias("measure"), _edges_below(n, edges[n]).alias("bin"))
                                 for n in names)))
    found = {n: [[0, 0] for _ in range(len(edges[n]) + 1)] for n in names}
    for row in stats.select("poor", ranges.alias("r")).groupBy("r.measure", "r.bin", "poor").count().collect():
        found[row["measure"]][row["bin"]][0 if row["poor"] else 1] = row["count"]
    return {n: [(edge, *found[n][k]) for k, edge in enumerate([*edges[n], float("inf")])] for n in names}


def _precision(poor: int, good: int) -> float:
    """Share of poor rows, drawn toward one half while few rows are covered."""
    return (poor + 1) / (poor + good + 2)


def _best_condition(counts: dict, least: int) -> tuple[float, int, Condition] | None:
    best = None
    for measure, ranges in counts.items():
        all_poor, all_good = sum(r[1] for r in ranges), sum(r[2] for r in ranges)
        poor = good = 0
        for edge, p, g in ranges[:-1]:
            poor, good = poor + p, good + g
            for above, a, b in ((False, poor, good), (True, all_poor - poor, all_good - good)):
                if a >= least:
                    candidate = (round(_precision(a, b), 6), a, Condition(measure, above, edge))
                    if best is None or candidate[:2] > best[:2]:
                        best = candidate
    return best


def _pruned(rule: Rule, held_out: DataFrame) -> tuple[Rule, float]:
    """``rule`` without the last conditions that do not help on held-out rows, and its precision there."""
    prefixes = [Rule(rule.conditions[:k]) for k in range(1, len(rule.conditions) + 1)]
    sums = []
    for k, prefix in enumerate(prefixes):
        sums += [F.count_if(prefix.column() & F.col("poor")).alias(f"p{k}"),
                 F.count_if(prefix.column() & ~F.col("poor")).alias(f"g{k}")]
    row = held_out.agg(*sums).first()
    scored = [(_precision(row[f"p{k}"], row[f"g{k}"]), -k) for k in range(len(prefixes))]
    score, k = max(scored)
    return prefixes[-k], score


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, bins: int = 64,
                least_rows: int = 8, least_precision: float = 0.9) -> list[Rule]:
    """An ordered decision list by sequential covering.

    ``labelled`` has the counts of ``text_statistics`` and a boolean ``poor``.
    Each rule grows by the threshold that covers poor rows most precisely, is
    pruned on the held-out third of the rows, and takes the rows it covers out of
    the next rule's sight. A rule that covers fewer than ``least_rows`` poor rows
    or stays under ``least_precision`` ends the list. Every step is an aggregate
    in Spark; the driver sees counts by value range only. Rows with a NULL label
    are left out; without poor rows the list is empty.
    """
    split = F.pmod(F.xxhash64("n_words", "word_chars", "n_distinct_words"), F.lit(3)) == 0
    rows = written(labelled.where("poor is not null").withColumns({n: make() for n, make in MEASURES.items()})
                   .withColumn("held_out", split).repartition(8), "labelled-statistics")  # a bounded sample
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(first_match(rules).isNull())
        rule, precision = Rule(()), 0.0
        while len(rule.conditions) < max_conditions and precision < 0.999:
            best = _best_condition(_counts(left.where(~F.col("held_out") & rule.column()), bins), least_rows)
            if best is None or best[0] <= precision:
                break
            precision, rule = best[0], Rule((*rule.conditions, best[2]))
        if not rule.conditions or precision < least_precision:
            break
        rule, checked = _pruned(rule, left.where("held_out"))
        if checked < min(least_precision, 0.5 + precision / 4):
            break
        rules.append(rule)
    return rules


def learn_from_labels(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> list[Rule]:
    """Rules learned from at most ``sample_rows`` labelled documents; ``quality`` 0 is poor."""
    sample = labelled_sample(documents, labels.where("quality is not null").select("doc_id", "quality"), sample_rows)
    return learn_rules(text_statistics(sample).withColumn("poor", F.col("quality") == 0))


def base_failed() -> Column:
    """Texts of under 50 words, or with more than half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with its statistics, ``base_failed``, ``failed_rule`` and ``kept`` instead of the text.

    ``failed_rule`` is the number of the first learned rule that holds, else
    NULL. Texts that are NULL or empty fail the base rule. Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    return text_statistics(docs, text).withColumn("base_failed", base_failed()) \
        .withColumn("failed_rule", first_match(rules)) \
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the base rule and every learned rule, columns unchanged."""
    columns = docs.columns
    whole = docs.withColumn("_row", F.struct(*columns)).select("_row", F.col("text").alias("_text"))
    return judge(whole, rules, "_text").where("kept").select("_row.*")
