"""Deletes later copies of repeated runs of lines, found by prefix doubling over line ids.

Built-in Spark functions only. A document is the sequence of ids of its lines that are not blank, and
a suffix starts at each of them. Prefix doubling names the first 1, 2, 4, ... lines of every suffix: the name of a prefix is made
of the names of its halves. Suffixes never leave their document, so doubling needs no shuffle. One
shuffle then brings equal names together. Such a group is an interval of the suffix array whose
suffixes have at least that many lines in common, and all but its first suffix start a later copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookalike.llm.frames import free_name, staged, with_computed

#: Words that a repeated run needs; shorter runs, such as "Thank you.", repeat by chance.
MIN_WORDS = 5
_WORD = r"[^\x09-\x0D\x20]+"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _doubled(level: str, length: int):
    """Names prefixes of twice the length by their halves; words are null where the document ends before."""

    def join(half: Column, i: Column) -> Column:
        ahead = F.get(F.col(level), i + length)
        return F.struct(F.xxhash64(half["name"], ahead["name"]).alias("name"), (half["words"] + ahead["words"]).alias("words"))

    return join


def _prefixes(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, version, name, start, lines)``: for each line, the shortest named runs of enough words that start or end there.

    A longer repeated run is the union of such runs, so they decide which lines go. A run of any
    length is named by doubled prefixes laid end to end. Blank lines are left out and not counted in
    ``start``. Each line so has a word, and ``min_words`` lines are always enough.
    """
    word_count = lambda line: F.regexp_count(line, F.lit(_WORD))
    level = F.transform(_lines("text"), lambda x: F.struct(F.xxhash64(F.rtrim(x)).alias("name"), word_count(x).alias("words")))
    level = F.filter(level, lambda x: x["words"] > 0)
    named = with_computed(docs.select("doc_id", F.xxhash64("text").alias("version"), "text"), "p0", level).drop("text")
    longest = max(min_words, 1)
    top = longest.bit_length() - 1
    for j in range(top):
        named = with_computed(named, f"p{j + 1}", F.transform(f"p{j}", _doubled(f"p{j}", 1 << j)))

    def run(start, lines):
        parts, at = [], 0
        for j in reversed(range(top + 1)):
            if lines >> j & 1:
                parts.append(F.get(F.col(f"p{j}"), start + at))
                at += 1 << j
        name = parts[0]["name"] if len(parts) == 1 else F.xxhash64(*(p["name"] for p in parts))
        found = F.struct(name.alias("name"), start.alias("start"), F.lit(lines).alias("lines"))
        return F.when(sum((p["words"] for p in parts[1:]), parts[0]["words"]) >= min_words, found)

    def shortest(i, ends_here):
        return F.coalesce(*(run(i - (n - 1) if ends_here else i + 0, n) for n in range(1, longest + 1)))

    both = F.transform("p0", lambda x, i: F.array_distinct(F.array(shortest(i, False), shortest(i, True))))
    rows = named.select("doc_id", "version", F.explode_outer(F.flatten(both)).alias("run"))
    return rows.where("run IS NOT NULL").select("doc_id", "version", "run.name", "run.start", "run.lines").distinct()


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, removed: str = "removed_lines") -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and a column that counts deleted lines.

    A run counts from ``min_words`` words on. Its first copy, by doc_id and then by line, stays; all
    others go, within a document too. Where copies overlap, as in a few lines written over and over, the
    lines before the second copy stay. Lines are equal when they differ in trailing spaces at most. Blank
    lines don't tell runs apart; they go where no line next to them stays.
    Null and empty texts stay as they are, and so do texts of rows without doc_id, which count as the
    first. Rows that repeat doc_id and text are the same document and keep the same lines. The count
    column takes a free name if ``docs`` has one of that name.
    """
    runs = staged(_prefixes(docs.select("doc_id", "text"), min_words), "line_runs")
    place = F.struct("doc_id", "start")
    first = runs.groupBy("name", "lines").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    # Spark splits a frequent run among tasks only where neither side of the join is an aggregate by name.
    first = staged(first.select("name", "lines", "first"), "first_runs")
    later = runs.join(first, ["name", "lines"]).where(place > F.col("first"))
    gone = later.select("doc_id", "version", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("lines") - 1)).alias("line"))
    names = ("cut_id", "cut_version", "cut_lines", "all_lines", "filled_lines", "kept_lines", removed)
    id_, version, cut, lines, filled, kept, count = (free_name(docs, n) for n in names)
    cuts = gone.groupBy(F.col("doc_id").alias(id_), F.col("version").alias(version)).agg(F.collect_set("line").alias(cut))
    joined = docs.join(cuts, (docs["doc_id"] == F.col(id_)) & (F.xxhash64(docs["text"]) == F.col(version)), "left")
    joined = with_computed(joined, lines, F.when(F.col(cut).isNotNull(), _lines("text")))
    places = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(F.col(lines), i).rlike(_WORD))
    joined = with_computed(joined, filled, F.when(F.col(cut).isNotNull(), places))
    # A line that stays keeps the blank lines on both sides.
    first_kept = lambda k: F.coalesce(F.get(F.col(filled), k - 1) + 1, F.lit(0))
    last_kept = lambda k: F.coalesce(F.get(F.col(filled), k + 1), F.size(lines)) - 1
    stay = F.array_except(F.sequence(F.lit(0), F.size(filled) - 1), cut)
    stay = F.array_distinct(F.flatten(F.transform(stay, lambda k: F.sequence(first_kept(k), last_kept(k)))))
    joined = with_computed(joined, kept, F.when(F.col(cut).isNotNull(), stay))
    text = F.when(F.col(cut).isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(F.col(lines), i)), "\n"))
    rest = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return joined.select(*rest, F.when(F.col(cut).isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias(count))
