"""Remove repeated runs of lines, keeping the first copy of each.

A text is a sequence of line names. Prefix doubling names every stretch of 2, 4,
8, ... lines by the names of its halves, so that two suffixes share a prefix of
any length exactly if two names agree. For each line, the shortest stretch that
starts there and has ``min_words`` words is looked up, and likewise the one that
ends there. Suffixes that agree on such a stretch are one interval of the suffix
array; all but the first occurrence are later copies. Together, these stretches
cover exactly the maximal repeated runs of ``min_words`` words or more.

Names are 64-bit hashes, checked by the stretch's words and characters, so the rounds
of doubling need neither a sort nor a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.graph import flagged, free_name, likely_in, stored
from rillet.llm.mixing import WORD

_CHARS = 1 << 24  # characters are counted above the words in one number


def _levels(names: Column, sizes: Column, rounds: int, df: DataFrame, tag: str) -> tuple[DataFrame, list[str], list[str]]:
    """Add the names and sizes of all stretches of 1, 2, 4, ... lines."""
    n, s = [f"{tag}n0"], [f"{tag}s0"]
    df = df.withColumns({n[0]: names, s[0]: sizes})
    for k in range(rounds):
        later = lambda c: F.slice(c, (1 << k) + 1, F.greatest(F.size(c) - (1 << k), F.lit(0)))
        whole = lambda f: lambda a, b: F.when(b.isNotNull(), f(a, b))
        df = df.withColumns({f"{tag}n{k + 1}": F.zip_with(n[-1], later(n[-1]), whole(F.xxhash64)),
                             f"{tag}s{k + 1}": F.zip_with(s[-1], later(s[-1]), whole(lambda a, b: a + b))})
        n.append(f"{tag}n{k + 1}")
        s.append(f"{tag}s{k + 1}")
    return df, n, s


def _stretches(names: list[str], sizes: list[str], min_words: int, seed: int) -> Column:
    """For each line, the shortest stretch from there that has ``min_words`` words:
    its first and last line, name and size; the end is null where words run out."""
    state = lambda at, name, size: F.struct(at.alias("at"), name.alias("name"), size.alias("size"))

    def doubled(k: int):
        """Move on by 2**k lines if that leaves too few words still."""
        def step(x: Column) -> Column:
            size = x["size"] + F.get(F.col(sizes[k]), x["at"])
            return F.when(F.pmod(size, F.lit(_CHARS)) < min_words, state(
                x["at"] + (1 << k), F.xxhash64(x["name"], F.get(F.col(names[k]), x["at"])), size)).otherwise(x)
        return step

    def closed(i: Column) -> Column:
        s = F.array(state(i, F.lit(seed).cast("long"), F.lit(0).cast("long")))
        for k in reversed(range(len(names))):
            s = F.transform(s, doubled(k))
        return F.transform(s, lambda x: F.struct(
            i.alias("first"), x["at"].alias("last"), F.xxhash64(x["name"], F.get(F.col(names[0]), x["at"])).alias("name"),
            (x["size"] + F.get(F.col(sizes[0]), x["at"])).alias("size")))[0]

    lines = F.filter(F.sequence(F.lit(0), F.size(names[0])), lambda i: i < F.size(names[0]))
    return F.filter(F.transform(lines, closed), lambda x: x["size"].isNotNull())


def repeated_stretches(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines to cut from documents (doc_id, text): doc_id, __text (the text's hash)
    and __cut, the numbers of the lines that repeat earlier ones.

    Earlier means a smaller doc_id (null first), then text hash, then line.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("i"), F.xxhash64(line).alias("name"),
        (F.regexp_count(line, F.lit(WORD)) + F.length(line).cast("long") * _CHARS).alias("size")))
    full = F.filter(lines, lambda x: F.pmod(x["size"], F.lit(_CHARS)) > 0)
    df = docs.select("doc_id", F.xxhash64("text").alias("__text"), full.alias("x")).where(
        F.aggregate("x", F.lit(0).cast("long"), lambda n, x: n + F.pmod(x["size"], F.lit(_CHARS))) >= min_words)
    rounds = max(1, (min_words - 1).bit_length()) - 1
    df, n, s = _levels(F.col("x.name"), F.col("x.size"), rounds, df, "f")
    df, rn, rs = _levels(F.reverse("x.name"), F.reverse("x.size"), rounds, df, "r")
    ends = F.size("x") - 1
    back = F.transform(_stretches(rn, rs, min_words, 1), lambda y: F.struct(
        (ends - y["last"]).alias("first"), (ends - y["first"]).alias("last"), y["name"], y["size"]))
    found = stored(df.select("doc_id", "__text", "x", F.explode(F.concat(_stretches(n, s, min_words, 0), back)).alias("y"))
                   .select("doc_id", "__text", F.get(F.col("x.i"), F.col("y.first")).alias("first"),
                           F.get(F.col("x.i"), F.col("y.last")).alias("last"), "y.name", "y.size"), "stretches")
    again = found.groupBy("name", "size").agg(F.count("*").alias("c")).where("c > 1").drop("c")
    again = stored(again, "repeated")
    copies = stored(likely_in(found, ["name", "size"], again).join(again, ["name", "size"]).distinct(), "copies")
    place = F.struct("doc_id", "__text", "first", "last")
    original = copies.groupBy("name", "size").agg(F.min(place).alias("original"))
    o = F.col("original")
    # A copy that begins inside the first one loses only what lies behind that.
    same = F.struct("doc_id", "__text").eqNullSafe(F.struct(o["doc_id"], o["__text"])) & (F.col("first") <= o["last"])
    return (copies.join(original, ["name", "size"]).where(~place.eqNullSafe(o))
            .withColumn("first", F.when(same, o["last"] + 1).otherwise(F.col("first")))
            .groupBy("doc_id", "__text").agg(F.collect_set(F.struct("first", "last")).alias("__cut")))


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents (doc_id, text, ...) without later copies of repeated line runs.

    A run counts if it has ``min_words`` words or more; blank lines inside don't break it
    and are cut with it. The first copy, in the order of doc_id and
    line, stays whole, also where later ones overlap it. All rows and columns stay, and a last column
    ``n_cut`` is added, the number of lines cut; underscores are appended if its name is taken. A text may end up empty. Null and empty texts stay as they are; rows with equal
    id and text are one document and cut nothing from each other.
    """
    cuts = stored(repeated_stretches(docs, min_words), "cuts").select(F.col("doc_id").alias("__id"), "__text", "__cut")
    rows = flagged(docs.withColumn("__hash", F.xxhash64("text")), ["doc_id", "__hash"],
                   cuts.select(F.col("__id").alias("doc_id"), F.col("__text").alias("__hash")))
    joined = rows.where("__likely").join(
        cuts, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__text")), "left")
    lines, n_cut = F.split("text", "\n"), free_name(docs, "n_cut")
    gone = F.array_distinct(F.flatten(F.transform("__cut", lambda c: F.sequence(c["first"], c["last"]))))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    rest = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    changed = joined.select(
        *[F.when(F.col("__cut").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.when(F.col("__cut").isNull(), 0).otherwise(F.size(gone)).cast("long").alias(n_cut))
    return rows.where("not __likely").select(*docs.columns, F.lit(0).cast("long").alias(n_cut)).union(changed)
