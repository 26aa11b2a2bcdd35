"""Grouping of spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The shorter word of a pair, cut in two, contributes its two disjoint chunks; the longer one all grams that
lie where such a chunk can lie. A single edit leaves one chunk whole and moves it by one place at most, so
pairs meet by an equality join on chunk and place, and an edit distance verifies them. The rest of the
word, which holds the edit, still agrees in its first or its last letter; this splits common chunks.

Stored words take far less room than the rows made of them, so their files look small enough to be sent
whole to every task. All joins here ask for a merge instead, which spreads both sides over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsight.llm.frames import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(df: DataFrame, text: str) -> DataFrame:
    """One row with ``word`` for each run of Latin letters, A to Z in lower case; a NULL text has none."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return df.withColumn("word", F.explode(runs))


def common_words(words: DataFrame, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number ``n`` of rows, for words long and frequent enough; NULL words are left out."""
    return words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_count)


def _chunks(word: Column, cut_length: Column, moved: Column) -> Column:
    """The two chunks of a word of ``cut_length`` letters, the second one read ``moved`` letters further.

    Each chunk comes twice, with the first and with the last letter of the rest of the word.
    """
    half, length = F.floor(cut_length / 2).cast("int"), F.length(word)
    rows = []
    for part, start, size in ((1, F.lit(0), half), (2, half + moved, cut_length - half)):
        chunk = F.substring(word, start + 1, size)
        rest = F.concat(F.substring(word, F.lit(1), start), F.substring(word, start + size + 1, length))
        rows += [F.struct(F.lit(part).alias("part"), chunk.alias("chunk"), F.lit(end).alias("end"),
                          F.substring(rest, at, 1).alias("letter")) for end, at in (("first", 1), ("last", -1))]
    return F.array(*rows)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct words that differ by exactly one edit, each in both orders.

    ``words`` holds each word once; words have two letters or more.
    """
    shifts = words.select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("shift"))
    length = F.length("word")
    chunks = shifts.select(F.col("word").alias("short"), "shift", (length + F.col("shift")).alias("length"),
                           F.inline(_chunks(F.col("word"), length, F.lit(0))))
    grams = shifts.select(F.col("word").alias("long"), "shift", length.alias("length"),
                          F.inline(_chunks(F.col("word"), length - F.col("shift"), F.col("shift"))))
    met = chunks.join(grams.hint("merge"), ["length", "shift", "part", "chunk", "end", "letter"])
    # Words of equal length meet in both roles; one order is enough.
    near = met.where("(shift = 1 OR short < long) AND levenshtein(short, long, 1) = 1").select("short", "long").distinct()
    return near.select(F.inline(F.array(
        F.struct(F.col("short").alias("a"), F.col("long").alias("b")), F.struct(F.col("long").alias("a"), F.col("short").alias("b")))))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual form and the root of each word, for ``word`` and its count ``n``.

    A word's ``form`` is its most frequent near word (ties: the smallest), if that is at least ``ratio``
    (2 or more) times as frequent, else NULL; ``form_n`` is the form's count and ``n_near`` the number of
    near words. Forms followed to the last give ``root``, the word itself if it has no form.
    """
    counted = stored(words.select("word", "n"), "words")
    counts = counted.select(F.col("word").alias("b"), F.col("n").alias("b_n"))
    near = near_words(counted.select("word")).join(counts.hint("merge"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("rank"), "b")).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    forms = stored(counted.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best.b")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")
    # Each round doubles the steps that a root has followed. Counts double with each step, so rounds are few.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return forms.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
