"""Personal data and secrets in texts, replaced by keyed surrogates of the same type and format."""

from __future__ import annotations

import secrets
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from areamail.llm.common import written

# Titles that stand before a name, alone or together, in the usual and in capital letters.
MALE, FEMALE_TITLES = "Mr|MR|Herr|HERR|Monsieur|MONSIEUR|Señor|Господин|Κύριος", "Mrs|MRS|Ms|MS|Miss|MISS|Frau|FRAU|Madame|MADAME|Señora|Госпожа|Κυρία"
TITLES = rf"(?:(?:{MALE}|{FEMALE_TITLES}|Dr|DR|Doctor|Prof|PROF|Professor)\.? )+"
NAME = r"\p{Lu}(?:\p{L}+|\.)?(?:[-'’]\p{Lu}\p{L}+)*"

# What is detected, as Java expressions. Earlier kinds win where two could start at the same place.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![A-Za-z0-9])(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_+/-]{8,}+",
    "access_key": r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\p{L}\p{N}])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "social_security": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "ip": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)(?!\p{L})",
    "ipv6": r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "person": rf"(?<![\p{{L}}\p{{N}}]){TITLES}{NAME}(?: {NAME}){{0,2}}",
}

# How card numbers are written: unbroken or in the issuers' groups. The longest form starts like the most common one,
# so it is looked for on its own. Years are no card's first group.
CARD_FORMS = (r"\d{13,19}|(?!(?:19|20)\d\d[ -])\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{4,5}|\d{5}[ -]\d{6}|\d{4}[ -]\d{5})"
              r"|\d{6}[ -]\d{13}", r"(?!(?:19|20)\d\d[ -])(?:\d{4}[ -]){4}\d{3}")

# A cheap sign that a text may hold the kind; most texts fail it and are spared the full expression.
SIGNS = {"email": "@", "secret": "[=:]", "iban": r"[A-Z]{2}\d\d", "ipv6": "[0-9A-Fa-f]:[0-9A-Fa-f:]", "person": r"\p{Lu}\p{L}+\.? \p{Lu}"}

# The part of a mention that says what it is and stays as it was.
KEPT = (r"^(?:(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?|AKIA|[A-Z]{2}(?=\d\d ?[A-Z0-9]{4})|\+\d{1,3}"
        rf"|{TITLES})")
FEMALE = rf"(?:^| )(?:{FEMALE_TITLES})\b"

# Syllables that names are built from, and the usual last letter of male and female given names, by script.
SYLLABLES = {
    "latin": ("bel dan ker lin mar nor pel rin sal tor ven wil han jor kas lom", "o", "a"),
    "cyrillic": ("бел дан кер лин мар нор пел рин сал тор вен вил хан жор кас лом", "ор", "а"),
    "greek": ("βελ δαν κερ λιν μαρ νορ πελ ριν σαλ τορ βεν φιλ χαν γιορ κασ λομ", "ος", "α"),
}

DIGITS, HEX, LOWER, UPPER = "0123456789", "abcdef", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LAST_DRAW = 20


def has_private(text: Column) -> Column:
    """Whether ``text`` holds anything that fits one of ``KINDS``; false for NULL."""
    numeric = [F.coalesce(text.rlike(pattern), F.lit(False)) for kind, pattern in KINDS.items() if kind not in SIGNS]
    found = text.rlike("[0-9]") & reduce(or_, numeric)
    for kind, sign in SIGNS.items():
        found = found | (text.rlike(sign) & text.rlike(KINDS[kind]))
    return F.coalesce(found, F.lit(False))


def _byte(stream: Column, place: Column | int) -> Column:
    """The ``place``-th byte of a hex stream, which repeats after its end."""
    at = F.lit(place) if isinstance(place, int) else place
    return F.conv(F.substring(stream, F.pmod(2 * at, F.lit(256)) + 1, F.lit(2)), 16, 10).cast("int")


def _stream(secret: str, *parts: Column) -> Column:
    draw = lambda half: F.sha2(F.concat_ws("\x1f", F.lit(secret), F.lit(half), *parts), 512)
    return F.concat(draw("a"), draw("b"))


def _pick(alphabet: str, number: Column) -> Column:
    return F.substring(F.lit(alphabet), F.pmod(number, F.lit(len(alphabet))) + 1, F.lit(1))


def _same_format(value: Column, stream: Column) -> Column:
    """Each digit becomes a digit and each Latin letter a letter of its case; hex strings stay hex."""
    is_hex = value.rlike(r"^[0-9a-f:]+$")

    def drawn(char: Column, place: Column) -> Column:
        number = _byte(stream, place)
        return F.when(char.rlike("[0-9]"), _pick(DIGITS, number)).when(is_hex & char.rlike("[a-f]"), _pick(HEX, number)) \
            .when(char.rlike("[a-z]"), _pick(LOWER, number)).when(char.rlike("[A-Z]"), _pick(UPPER, number)).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), drawn), "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit string; ``doubled`` is 1 to double every second digit from the last but one, 0 from the last."""
    def weigh(char: Column, place: Column) -> Column:
        digit = char.cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(F.pmod(place, F.lit(2)) == doubled, twice).otherwise(digit)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda total, x: total + x)


def _card(value: Column, stream: Column) -> Column:
    """Same first digit and grouping, other digits, valid check digit."""
    body = F.concat(F.substring(value, 1, 1), _same_format(F.substring(value, F.lit(2), F.length(value) - 2), stream))
    check = F.pmod(10 - F.pmod(_luhn_sum(F.regexp_replace(body, "[ -]", ""), 0), F.lit(10)), F.lit(10))
    return F.concat(body, check.cast("string"))


def _alone(pattern: str | Column) -> Column:
    """The pattern without a letter or digit right before or after it."""
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.lit(pattern), F.lit(r")(?![\p{L}\p{N}])"))


def _valid_cards(text: Column) -> Column:
    """An expression for the card numbers in ``text`` whose check digit is right; it matches nothing where there are none.

    Numbers in a usual form are tested first, each by itself, so digits that stand
    beside a card are not taken for a part of it. What is left may be grouped in any way.
    """
    valid = lambda found: F.filter(found, lambda card: F.pmod(_luhn_sum(F.regexp_replace(card, "[ -]", ""), 1), F.lit(10)) == 0)
    either = lambda cards: F.when(F.size(cards) > 0, F.array_join(F.array_distinct(cards), "|")).otherwise(F.lit("(?!)"))
    starts = [F.lit(rf"(?<![\p{{L}}\p{{N}}])(?=({form})(?![\p{{L}}\p{{N}}]))") for form in CARD_FORMS]
    usual = either(valid(F.concat(*(F.regexp_extract_all(text, start, F.lit(1)) for start in starts))))
    others = F.regexp_extract_all(F.regexp_replace(text, _alone(usual), F.lit("#")), F.lit(KINDS["card"]), F.lit(0))
    return F.concat(usual, F.lit("|"), either(valid(others)))


def _titled(text: Column) -> Column:
    """The persons that ``text`` names with a title."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(KINDS["person"]), F.lit(0)))


def _without_title(person: Column) -> Column:
    return F.regexp_replace(person, F.lit(f"^{TITLES}"), F.lit(""))


def _known_names(text: Column) -> Column:
    """An expression for full and family names of titled persons, where they stand without a title."""
    full = F.transform(_titled(text), _without_title)
    family = F.filter(F.transform(full, lambda name: F.regexp_extract(name, r"[^ ]+$", 0)), lambda name: ~name.endswith("."))
    quoted = F.transform(F.concat(full, family), lambda name: F.concat(F.lit(r"\Q"), name, F.lit(r"\E")))
    return F.when(F.size(full) > 0, F.array_join(F.array_distinct(quoted), "|")).otherwise(F.lit("(?!)"))


def _detect() -> Column:
    """One expression for all kinds, with the card numbers and names that the text is known to hold."""
    kinds = (_alone(F.col("_cards")) if kind == "card" else F.lit(f"(?:{pattern})") for kind, pattern in KINDS.items())
    return F.concat_ws("|", *kinds, _alone(F.col("_names")))


def _named_before(mention: Column, titled: Column) -> Column:
    """The titled person whose full or family name ``mention`` is; NULL for all other mentions."""
    ends = F.filter(titled, lambda person: F.endswith(person, F.concat(F.lit(" "), mention)))
    whole = F.filter(ends, lambda person: _without_title(person) == mention)
    return F.when(~F.array_contains(titled, mention), F.coalesce(F.get(whole, F.lit(0)), F.get(ends, F.lit(0))))


def _name(value: Column, kept: Column, secret: str, draw: Column) -> Column:
    """A name of as many words, in the same script, with given names that fit the title.

    The family name depends on the real family name alone, so a person named in
    full and by family name stays one person.
    """
    words = F.split(value, " ")
    family_of = F.element_at(words, -1)
    full = F.size(words) > 1
    # A clash is drawn anew in the given name where there is one.
    family = _stream(secret, F.lit("family"), F.lower(family_of), F.when(full, F.lit("0")).otherwise(draw))
    given = _stream(secret, F.lit("given"), F.lower(value), draw)

    def build(script: str) -> Column:
        syllables, male, female = SYLLABLES[script]
        part = lambda stream, k: F.element_at(F.split(F.lit(syllables), " "), _byte(stream, k) % 16 + 1)
        first = F.concat(part(given, 0), part(given, 1), part(given, 2),
                         F.when(kept.rlike(FEMALE), F.lit(female)).otherwise(F.lit(male)))
        second = F.when(F.size(words) > 2, F.concat(F.initcap(F.concat(part(given, 3), part(given, 4))), F.lit(" ")))
        last = F.concat(*(part(family, k) for k in range(4)))
        return F.concat(F.when(full, F.concat(F.initcap(first), F.lit(" "))).otherwise(F.lit("")),
                        F.coalesce(second, F.lit("")), F.initcap(last))

    name = F.when(value.rlike(r"\p{IsCyrillic}"), build("cyrillic")).when(value.rlike(r"\p{IsGreek}"), build("greek")) \
        .otherwise(build("latin"))
    return F.when(F.upper(value) == value, F.upper(name)).otherwise(name)


def _surrogate(secret: str) -> Column:
    """The ``draw``-th surrogate of a (kind, kept, value) row."""
    kind, kept, value, draw = F.col("kind"), F.col("kept"), F.col("value"), F.col("draw").cast("string")
    stream = _stream(secret, kind, value, draw)
    octets = F.concat_ws(".", *((_byte(stream, 2 * k) % 223 + 1).cast("string") for k in range(4)))
    mailbox, domain = F.split_part(value, F.lit("@"), F.lit(1)), F.split_part(value, F.lit("@"), F.lit(2))
    mail = F.concat(_same_format(mailbox, stream), F.lit("@"), _same_format(
        F.regexp_replace(domain, r"\.[^.]*$", ""), _stream(secret, F.lit("domain"), domain)), F.lit(".example"))
    drawn = F.when(kind == "email", mail).when(kind == "ip", octets).when(kind == "card", _card(value, stream)) \
        .when(kind == "person", _name(value, kept, secret, draw)).otherwise(_same_format(value, stream))
    # A kind whose values are used up gets a tag that cannot clash.
    tag = F.concat(F.lit("["), kind, F.lit(" "), F.left(stream, F.lit(32)), F.lit("]"))
    return F.when(F.col("draw") < LAST_DRAW, drawn).otherwise(tag)


def _entities(mentions: DataFrame) -> DataFrame:
    """Distinct (kind, kept, value) of a table of distinct ``mention``, with cards that fail their check digit left out."""
    kind = F.coalesce(*(F.when(F.col("mention").rlike(f"^(?:{pattern})$"), F.lit(name)) for name, pattern in KINDS.items()))
    named = mentions.withColumn("kind", kind)
    lowered = F.when(F.col("kind").isin("email", "ipv6"), F.lower("mention")).otherwise(F.col("mention"))
    kept = F.when(F.col("kind").isin("email", "card", "ip", "ipv6", "social_security"), F.lit("")) \
        .otherwise(F.regexp_extract("mention", KEPT, 0))
    digits = F.regexp_replace("mention", "[ -]", "")
    return named.withColumn("kept", kept).withColumn("value", F.substring(lowered, F.length("kept") + 1, F.length("mention"))) \
        .where((F.col("kind") != "card") | (F.pmod(_luhn_sum(digits, 1), F.lit(10)) == 0))


def surrogate_table(mentions: DataFrame, secret: str) -> DataFrame:
    """``mention`` and its ``replacement`` for a table of distinct ``mention``.

    Equal values always get the same surrogate. A surrogate that two values would
    share, or that is itself a real value, is drawn anew until all are distinct.
    """
    entities = written(_entities(mentions), "private-entities")
    gender = F.when(F.col("kind") == "person", F.col("kept").rlike(FEMALE))
    values = entities.groupBy("kind", "value", gender.alias("female")).agg(F.min("kept").alias("kept"))
    real = values.select("kind", F.col("value").alias("surrogate")).distinct()
    waiting, settled = values.withColumn("draw", F.lit(0)), None
    while True:
        drawn = written(waiting.withColumn("surrogate", _surrogate(secret)), "surrogates-drawn")
        taken = real if settled is None else real.union(settled.select("kind", "surrogate"))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti").withColumn(
            "turn", F.row_number().over(W.partitionBy("kind", "surrogate").orderBy("value", "kept")))
        won = free.where("turn = 1").drop("turn")
        settled = written(won if settled is None else settled.unionByName(won), "surrogates")
        waiting = drawn.join(settled, ["kind", "value", "kept"], "left_anti").withColumn("draw", F.col("draw") + 1) \
            .drop("surrogate")
        if waiting.isEmpty():
            break
    same = (F.col("e.kind") == F.col("s.kind")) & (F.col("e.value") == F.col("s.value")) \
        & F.col("e.female").eqNullSafe(F.col("s.female"))
    return entities.withColumn("female", gender).alias("e").join(settled.alias("s"), same) \
        .select("mention", F.concat("e.kept", "surrogate").alias("replacement"))


def replace_private(docs: DataFrame, secret: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced by its surrogate.

    The same entity has the same surrogate in all documents, and different
    entities have different ones. A person named with a title is also found where the text has
    the full or family name alone. ``secret`` keys the choice: without it a
    surrogate cannot be traced back. By default it is drawn anew and forgotten. Texts
    without private data, NULL texts and all other columns stay as they are; repeated
    rows are changed alike; an empty table stays empty.

    Only texts with a mention are shuffled. Their mentions are gathered once for
    each distinct text, so many copies of one text cost no more than one.
    """
    secret = secret or secrets.token_hex(32)
    has = has_private(F.col(text))
    clean, private = docs.where(~has), docs.where(has)
    known = written(private.groupBy(F.md5(text).alias("_text_key")).agg(F.first(text).alias("text")).withColumns({
        "_cards": _valid_cards(F.col("text")), "_names": _known_names(F.col("text")), "_titled": _titled(F.col("text"))}),
        "private-texts")
    keys = ["_text_key", "_cards", "_names"]
    found = written(known.select(*keys, "_titled", F.regexp_extract_all("text", _detect(), F.lit(0)).alias("mentions")),
                    "private-mentions")
    each = found.select(*keys, "_titled", F.posexplode_outer("mentions").alias("place", "part")) \
        .withColumn("person", _named_before(F.col("part"), F.col("_titled"))) \
        .withColumn("mention", F.coalesce("person", "part")).drop("_titled")
    surrogates = written(surrogate_table(each.select("mention").where("mention is not null").distinct(), secret),
                         "private-surrogates")
    # A name alone takes as many of the last words of the person's surrogate as it has itself.
    last_words = F.array_join(F.slice(F.split(_without_title(F.col("replacement")), " "), -F.size(F.split("part", " ")),
                                      F.size(F.split("part", " "))), " ")
    new = F.coalesce(F.when(F.col("person").isNotNull(), last_words), F.col("replacement"), F.col("part"))
    filled = written(each.join(surrogates, "mention", "left").groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("place", new.alias("new")))).alias("_new")), "private-replacements")
    between = F.split(F.col(text), _detect(), -1)
    spliced = F.array_join(F.transform(between, lambda part, i: F.concat(
        part, F.coalesce(F.get(F.col("_new"), i)["new"], F.lit("")))), "")
    changed = private.withColumn("_text_key", F.md5(text)).join(filled, "_text_key").withColumn(text, spliced)
    return clean.unionByName(changed.select(*docs.columns))
