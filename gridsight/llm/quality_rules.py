"""Quality rules in a short-circuit cascade: the rule that rejects most per unit of cost comes first."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsight.llm.frames import BLANKS, let, stored, words_of

SYMBOLS = "[#*$%&|<>]"
SAMPLE_ROWS = 2_000
WINDOW = 5


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the text, the first one included."""
    word = lambda i, k: F.get(words, i + k)
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*[word(i, k) for k in range(WINDOW)]))
    hash_at = lambda pairs, i: F.get(pairs, i)["hash"]

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        starts = let(pairs, lambda p: F.array_sort(F.transform(F.filter(
            p, lambda x, i: (F.when(i > 0, hash_at(p, i - 1)).eqNullSafe(x["hash"])) | (hash_at(p, i + 1).eqNullSafe(x["hash"]))),
            lambda x: x["at"])))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """The measures that the rules use, by name; a NULL text measures like an empty one."""
    body, words = F.coalesce(text, F.lit("")), words_of(text)
    lines = F.filter(F.split(body, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(words, _repeated_words),
        "n_capitals": (F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}", ""))).cast("long"),
    }


def standard_rules(text: str, measured: dict[str, Column] | None = None) -> dict[str, Column]:
    """Rules on a text column; each is true where a document is rejected and reads only what it needs.

    Where the measures are columns already, pass them as ``measured`` so that none is taken twice.
    """
    m = measured or measures(F.col(text))
    return {
        "few_words": m["n_words"] < 10,
        "long_or_short_words": ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
        "symbols": m["n_symbols"] * 3 > m["n_words"],
        "capitals": m["n_capitals"] * 2 > m["word_chars"],
        "repeated_lines": m["n_dup_lines"] * 3 > F.size(F.split(F.col(text), "\n")),
        "repeated_words": m["n_repeat_words"] * 100 > m["n_words"] * 20,
    }


def order_rules(df: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules by falling rejection per second, both measured on a sample.

    The sample holds about ``SAMPLE_ROWS`` rows of the whole frame. The order decides only how soon a
    document is rejected, never whether it is.
    """
    rows = df.count()
    sample = stored(df.sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=11), "rule-sample")
    worth = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        n, out = sample.agg(F.count("*"), F.count_if(rejects)).first()
        worth[name] = (out + 0.5) / (n + 1) / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def apply_rules(df: DataFrame, rules: dict[str, Column], order: list[str] | None = None) -> DataFrame:
    """Add ``rejected_by``: the first rule of the cascade that rejects the row, or NULL if none does.

    The rules run in one CASE expression, so that later, dearer ones are skipped once a row is
    rejected. ``order`` defaults to that of ``order_rules``. A rule that gives NULL does not reject. All input columns are kept, except one named
    ``rejected_by``, which is replaced.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order or order_rules(df, rules)):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return df.withColumn("rejected_by", verdict)
