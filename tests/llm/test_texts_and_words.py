"""Fill-in-the-middle texts, piece encoding and spelling variants against brute force and the sentencepiece library."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsight.llm import fill_in_middle, piece_bpe, queries, spelling
from gridsight.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, line_boundaries
from gridsight.llm.frames import stored

TEXTS = [None, "", " ", "\n", "\n\n\n", "one line", "a\nb\nc", "a\r\nb\n", "é𝒳\n<\n日本\nx", "a\n<S>\nb", "  two   blanks▁▁ ", "\t\x00\x1f<0x41></s>",
         "naïve coöperation " * 9, "line\n" * 70_000, "x" * 30_000, "same\ntext\n", "same\ntext\n"]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts made up for these tests, with a column whose name clashes with a result."""
    return spark.createDataFrame([(i, t, "mine", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, form string, other int")


@pytest.mark.parametrize("values, kinds", [
    ([0, 5, 9, 70_000], [ArrayContainer, ArrayContainer]),
    (range(3, 60_000), [RunContainer]),
    (range(0, 200_000, 3), [*[BitmapContainer] * 3, ArrayContainer]),
    ([*range(10), *range(65_536 * 3, 65_536 * 3 + 50)], [RunContainer, RunContainer]),
    ([7], [ArrayContainer]),
])
def test_boundary_sets_select_like_a_sorted_list(values, kinds):
    values = np.array(list(values), np.int64)
    found = BoundarySet(values)
    assert [type(c) for c in found.containers] == kinds and len(found) == len(values)
    for k in {*range(0, len(values), max(1, len(values) // 500)), len(values) - 1}:
        assert found.select(k) == values[k]
    with pytest.raises(IndexError):
        found.select(len(values))


def test_line_boundaries():
    for t in filter(None, TEXTS):
        lines = re.findall(r"[^\n]*\n|[^\n]+", t)
        edges = line_boundaries(t)
        assert len(edges) == len(lines) + 1
        assert [edges.select(k) for k in range(min(len(edges), 50))] == [sum(map(len, lines[:k])) for k in range(min(len(edges), 50))]


def rearranged(doc: int, text: str | None, percent: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[i: i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return text, "plain", len(lines), None, None
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    spm = h[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return out, "spm" if spm else "psm", len(lines), len(prefix), len(middle)


@pytest.mark.parametrize("percent", [100, 60])
def test_rearranged_texts_and_their_restoration(docs, percent):
    out = fill_in_middle.fill_in_middle(docs, "doc_id", "text", percent=percent)
    rows = out.withColumn("back", fill_in_middle.restored(F.col("fim_text"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) and {r["other"] for r in rows} == {5}
    for r in rows:
        assert (r["fim_text"], r["form"], r["n_lines"], r["prefix_chars"], r["middle_chars"]) == rearranged(r["doc_id"], r["text"], percent)
        assert r["back"] == (r["text"] or "")
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_pieces_match_the_sentencepiece_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = piece_bpe.encode_texts(docs, "text", piece_bpe.vocabulary(), 2)
    assert out.columns == [*docs.columns, "piece_ids", "piece_text"] and out.count() == len(TEXTS)
    assert piece_bpe.disagreements(out, "text", path, 2).isEmpty()
    wrong = out.withColumn("piece_ids", F.concat(F.array(F.lit(5)), "piece_ids"))
    assert piece_bpe.disagreements(wrong, "text", path, 2).count() == len(TEXTS)
    assert [r["piece_ids"] for r in out.where("doc_id < 2").collect()] == [[2], [2]]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_groups(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def grouped(df) -> dict[str, tuple]:
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


def test_variants_match_brute_force(spark):
    """Words over few letters, so that chunks are common and most words have near ones; chains of forms included."""
    rng = np.random.default_rng(4)
    counts = {"".join(rng.choice(list("abé"), rng.integers(5, 9))): int(rng.integers(3, 400)) for _ in range(700)}
    counts |= {"zzzzz" + "z" * k: 3 * 2**k for k in range(9)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert grouped(spelling.group_variants(words)) == expected_groups(counts)


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straße straße STRAßE  rivers3rivers", None, "", "rivers Rivers river's", "tiny tiny tiny", "Ärger ärger Ärger Ärger"]
    runs = spelling.letter_runs(spark.createDataFrame([(t, "mine") for t in texts], "text string, word string"), "text")
    assert {r["word"]: r["n"] for r in spelling.common_words(runs).collect()} == {"straße": 3, "rivers": 4, "Ärger": 3}


def test_no_texts(docs):
    none = docs.where("doc_id < 0")
    assert fill_in_middle.fill_in_middle(none, "doc_id", "text").isEmpty()
    assert piece_bpe.encode_texts(none, "text", piece_bpe.vocabulary()).isEmpty()
    assert spelling.group_variants(spelling.common_words(spelling.letter_runs(none, "text"))).isEmpty()


def test_jobs_cover_every_document(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    digest = {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    assert {r["doc_id"]: r["restored_sha256"] for r in queries.run_fill_in_middle(spark, folder).collect()} == digest
    assert {r["doc_id"]: r["decoded_sha256"] for r in queries.run_encode_pieces(spark, folder).collect()} == digest
    words = Counter(w for t in texts.values() for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c[0].lower(), t)))
    counts = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert grouped(spelling.group_variants(spelling.common_words(spelling.letter_runs(docs, "text")))) == expected_groups(counts)


def test_stored_words_are_not_broadcast(spark):
    """The file of stored words is small, the rows made of them are many times larger."""
    words = stored(spark.range(200).select(F.concat(F.lit("word"), F.col("id").cast("string")).alias("word"), F.lit(1).alias("n")), "words")
    for df in (spelling.near_words(words.select("word")), spelling.group_variants(words)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
