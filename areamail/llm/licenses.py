"""License notices in texts, found by word pairs that vote for the same place of a template."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from areamail.llm.common import ascii_lower

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A license wording. ``exact`` wordings count only where all their words stand consecutively."""

    label: str
    wording: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)

NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
)


def _template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row for each word pair of each template: as large as the templates passed, so it may be broadcast."""
    rows = []
    for number, template in enumerate(templates):
        words = template.wording.split()
        rows += [(number, template.label, template.exact, len(words) - 1, place, a, b)
                 for place, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(
        rows, "template int, label string, exact boolean, pairs int, place int, word string, next_word string") \
        .withColumn("hash", F.xxhash64(F.xxhash64("word"), F.xxhash64("next_word"))).drop("word", "next_word")


def _pair_hashes(words: Column) -> Column:
    hashes = F.array(F.transform(words, lambda word: F.xxhash64(word)))
    return F.when(F.size(words) > 1, F.element_at(F.transform(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - 2), lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1)))), 1))


def license_spans(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, text: str = "text",
                  slack: int = 2, least_share: float = 0.7) -> DataFrame:
    """Every place of ``docs`` where a template's wording stands, whole or nearly so.

    Returns the other columns of ``docs`` and ``n_words`` with ``spans``: an array
    of (label, exact, start, end, share), empty where nothing is found. ``start``
    and ``end`` are word positions from 0.

    All word pairs of all texts are joined to template positions by 64-bit hash. A
    match votes for its diagonal, the place where the template would start.
    Diagonals at most ``slack`` words apart are one place with words added or
    missing; exact wordings allow no slack. A place counts if its votes cover
    ``least_share`` of the template's pairs within the template's length.
    NULL and empty texts have no words and no spans; repeated rows each give a row;
    columns of ``docs`` named like an added one are replaced.
    """
    keys = [c for c in docs.columns if c not in (text, "n_words", "spans")]
    words = F.array_remove(F.split(ascii_lower(F.col(text)), BETWEEN_WORDS), "")
    # The counts and hashes are computed before the explode, so that no row of it carries the words.
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), F.struct(*keys).alias("columns")).alias("doc"), words.alias("words")) \
        .select("doc", F.size("words").cast("long").alias("n_words"), _pair_hashes(F.col("words")).alias("hashes")) \
        .select("doc", "n_words", F.posexplode_outer("hashes"))
    known = F.broadcast(_template_pairs(docs.sparkSession, templates))
    wording = ["doc", "n_words", "template", "label", "exact", "pairs"]
    votes = rows.join(known, F.col("col") == F.col("hash"), "left") \
        .where("template is not null or coalesce(pos, 0) = 0") \
        .groupBy(*wording, (F.col("pos") - F.col("place")).alias("diagonal")) \
        .agg(F.count("template").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    by_place = W.partitionBy("doc", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_place) > F.when(F.col("exact"), 0).otherwise(slack)
    places = votes.withColumn("place", F.sum(F.when(apart, 1).otherwise(0)).over(by_place)) \
        .groupBy(*wording, "place") \
        .agg(F.min("first").cast("long").alias("start"), (F.max("last") + 1).cast("long").alias("end"),
             F.least(F.lit(1.0), F.sum("votes") / F.col("pairs")).alias("share"))
    holds = (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(least_share)) \
        & (F.col("end") - F.col("start") <= F.col("pairs") + slack)
    span = F.when(holds, F.struct("label", "exact", "start", "end", "share"))
    return places.groupBy("doc", "n_words").agg(F.array_sort(F.collect_list(span)).alias("spans")) \
        .select(*(F.col("doc.columns")[k].alias(k) for k in keys), "n_words", "spans")


def summarize_spans(found: DataFrame) -> DataFrame:
    """Counts, first and last place and labels of the spans of each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the exact
    phrases; ``labels`` adds the notices; ``score`` is the best covered share.
    """
    base = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        *(c for c in found.columns if c != "spans"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["start"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
