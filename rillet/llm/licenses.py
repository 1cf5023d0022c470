"""Find licence notices in texts by an exact set-similarity search.

A notice is found where a line, or a stretch of twice the notice's length that may
run over line ends, contains a given share of the notice's words. Words are ordered by
how many texts of the corpus have them, rarest first. A set of words can only reach the
share if it has one of the notice's first few words in that order (prefix filter),
enough words (length filter), and enough words after that one (positional filter).
Whole texts pass these filters before their lines and stretches are looked at. The
notices are a parameter and go into the expressions; texts are neither moved nor joined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Phrases that name a licence beyond doubt.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: The usual notices of common licences.
NOTICES = {
    "apache-2": ["licensed under the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"],
    "cc-by": ["licensed under a creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0"],
    "gpl-3": ["licensed under the gnu general public license version 3"],
    "mit": ["released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"],
}


def _phrase(phrase: str) -> str:
    """The first word of each place where the phrase stands, in any ASCII case."""
    first, *rest = phrase.split()
    return f"(?i)(?<!{_WORD}){first}(?={''.join(f'{_GAP}+{w}' for w in rest)}(?!{_WORD}))"


def _words(text: Column) -> Column:
    return F.split(F.lower(text), f"{_GAP}+")


def _ordered_words(docs: DataFrame, notices: Mapping[str, Sequence[str]]) -> list[str]:
    """All words of the notices, those in the fewest texts first."""
    words = sorted({w for texts in notices.values() for t in texts for w in t.split()})
    counts = dict(docs.select(F.explode(F.array_intersect(F.lit(words), _words(F.col("text")))).alias("w")).groupBy("w").count().collect())
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def _containment(notice: list[str], threshold: float) -> Callable[[Column], Column]:
    """The share of the notice's words that a set of words has, or null below ``threshold``."""
    need = ceil(threshold * len(notice) - 1e-9)
    prefix = notice[:len(notice) - need + 1]

    def share(words: Column) -> Column:
        at = F.array_position(words, F.element_at(F.array_intersect(F.lit(prefix), words), 1))
        able = (F.size(words) >= need) & F.arrays_overlap(words, F.lit(prefix))
        able = F.when(able, F.size(words) - at + 1 >= need).otherwise(False)
        both = F.size(F.array_intersect(words, F.lit(notice)))
        return F.when(able, F.when(both >= need, both / len(notice)))

    return share


def _stretches(text: Column, notice: list[str], need: int, reach: int) -> Column:
    """The notice's words in each ``reach`` words of a text that start with one of them
    and hold ``need`` or more, repeats included; null for other starts."""
    places = F.filter(F.transform(_words(text), lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                      lambda p: F.array_contains(F.lit(notice), p["word"]))

    def from_each(places: Column) -> Column:
        def stretch(p: Column, i: Column) -> Column:
            end = p["at"] + reach
            near = F.filter(F.slice(places, i + 1, F.lit(reach)), lambda q: q["at"] < end)
            return F.when(F.get(places, i + (need - 1))["at"] < end, F.array_intersect(F.lit(notice), F.transform(near, lambda q: q["word"])))
        return F.transform(places, stretch)

    return F.transform(F.array(places), from_each)[0]


def _best_share(text: Column, present: Column, notice: str, order: Sequence[str], threshold: float) -> Column:
    """The largest share of a notice in a line or stretch of a text whose words out of
    ``order`` are ``present``, or null."""
    words = sorted(set(notice.split()), key=order.index)
    share = _containment(words, threshold)
    lines = F.transform(F.split(text, "\n"), lambda line: F.array_intersect(F.lit(words), _words(line)))
    stretches = _stretches(text, words, ceil(threshold * len(words) - 1e-9), 2 * len(notice.split()))
    return F.when(share(present).isNotNull(), F.array_max(F.transform(F.concat(lines, stretches), share)))


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, Sequence[str]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Licences named in documents (doc_id, text).

    Returns one row per document row: doc_id, n_words, n_base (places where a phrase
    stands), first_word and last_word (the smallest and largest word they start at, from
    0), base_labels (of the phrases), labels (those and of all notices found; both
    sorted and joined by commas) and score, the largest share of a notice found, or 1
    with a phrase. Null and empty texts have no words and no labels.
    """
    order = _ordered_words(docs, notices)
    found = []
    for label, texts in notices.items():
        for text in texts:
            share = _best_share(F.col("rest"), F.col("present"), text, order, threshold)
            found.append(F.struct(F.lit(label).alias("label"), share.alias("share")))
    count = lambda text: F.regexp_count(text, F.lit(f"{_WORD}+")).cast("long")
    any_phrase = "|".join(f"(?:{_phrase(p)})" for p in phrases)
    places = lambda: F.split("rest", any_phrase)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("rest"), count(text).alias("n_words"),
                       F.array_intersect(F.lit(order), _words(text)).alias("present")).select(
        "doc_id", "n_words", "rest", F.filter(F.array(*found), lambda x: x["share"].isNotNull()).alias("found"),
        F.col("rest").rlike(any_phrase).alias("named"))
    named = lambda value: F.when(F.col("named"), value)
    labels = F.array_compact(F.array(*[F.when(F.col("rest").rlike(_phrase(p)), F.lit(v)) for p, v in phrases.items()]))
    base = F.coalesce(named(F.array_sort(F.array_distinct(labels))), F.array().cast("array<string>"))
    return rows.select(
        "doc_id", "n_words",
        F.coalesce(named(sum(F.regexp_count("rest", F.lit(_phrase(p))) for p in phrases)), F.lit(0)).cast("long").alias("n_base"),
        named(count(F.element_at(places(), 1))).alias("first_word"),
        named(F.col("n_words") - count(F.element_at(places(), -1)) - 1).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce(F.col("found.label"), F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("named"), 1.0).otherwise(F.coalesce(F.array_max("found.share"), F.lit(0.0))).alias("score"))
