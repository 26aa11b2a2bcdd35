"""Corpus operators against brute force on small rows, odd ones included."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridsight.llm import (
    bpe, jaccard_join, order_minhash, packing, quality_rules, sharding, substring_dedup, suffix_dedup, toxicity, url_filter,
)
from gridsight.llm.components import connected_components
from gridsight.llm.hashing import read_words

SCHEMA = "doc_id long, text string, shard string, block string"


def sentence(seed: int, n: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def texts():
    """Texts made up for these tests: copies, near copies, shared passages, blanks and one long text."""
    base, passage = sentence(1, 120), sentence(2, 40)
    out = [base, base, base.replace("w", "W", 3), f"{base} {sentence(3, 9)}", f"{sentence(4, 30)} {passage}",
           f"{passage} {sentence(5, 30)}", f"{sentence(6, 20)}\n{passage}\n{sentence(7, 5)}", None, "", "  \n ", "one two",
           "one two", "ééé ñandú ΑΣ Σ <|endoftext|> it's 12", "a a a a a a a a a a a a a a", sentence(8, 9000), passage * 2]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept", "kept") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def spec():
    return bpe.vocabulary()


def windows_removed(units: dict, width: int) -> dict:
    first = {}
    for doc in sorted(units):
        for i in range(len(units[doc]) - width + 1):
            first.setdefault(tuple(units[doc][i: i + width]), doc)
    out = {}
    for doc, u in units.items():
        hit = {j for i in range(len(u) - width + 1) if first[tuple(u[i: i + width])] < doc for j in range(i, i + width)}
        out[doc] = [x for i, x in enumerate(u) if i not in hit]
    return out


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_repeats_match_brute_force(docs, texts, block_bytes):
    limits = {"block_bytes": block_bytes, "shard_bytes": 4000}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated_words(docs, "doc_id", "text", **limits).collect()}
    assert {i: r["kept"] for i, r in got.items()} == {i: " ".join(k) for i, k in windows_removed(words, 13).items()}
    assert got[0]["shard"] == got[0]["block"] == "kept"
    raw = {i: (t or "").encode() for i, t in texts.items()}
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.remove_repeated_bytes(docs, "doc_id", "text", **limits).collect()}
    assert got == {i: bytes(k) for i, k in windows_removed(raw, 50).items()}


def test_words_with_like_hashes_stay_apart(spark):
    """Numbers whose hashes agree in 32 bits end passages that are otherwise equal."""
    numbers = [str(i) for i in range(300_000)]
    flat = np.frombuffer(" ".join(numbers).encode(), np.uint8)
    half = read_words(flat, np.array([0, len(flat)]))[0] >> np.uint64(32)
    order = np.argsort(half, kind="stable")
    pairs = [(numbers[order[i]], numbers[order[i + 1]]) for i in np.flatnonzero(half[order[1:]] == half[order[:-1]])]
    assert pairs
    texts = [f"{sentence(50 + k, 12)} {number}" for k, pair in enumerate(pairs) for number in pair]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in substring_dedup.remove_repeated_words(made, "doc_id", "text").collect()} == dict(enumerate(texts))


def test_common_anchors_are_spread_without_loss(docs, texts, monkeypatch):
    from gridsight.llm import repeats

    raw = {i: (t or "").encode() for i, t in texts.items()}
    tables = repeats.pa.table({"id": list(raw), "hash": list(raw), "text": [b.decode() for b in raw.values()]})
    alphabet = repeats.Alphabet(50, 20, len, suffix_dedup._bytes, suffix_dedup.first_documents)
    monkeypatch.setattr(repeats, "COMMON_BLOCKS", 1)
    blocks = [repeats.Block(tables.slice(i, 1), alphabet, 1) for i in range(len(raw))]
    notes = repeats.notes_table([n for i, b in enumerate(blocks) for n in b.anchor_notes(i)])
    shared = {r["block"]: r["data"] for r in repeats.note_rows(repeats._shared_anchors(notes), 0)}
    assert any(2 in x for x in shared.values())
    for i, b in enumerate(blocks):
        b.passages(np.frombuffer(shared.get(i, b""), np.uint8))
    notes = repeats.notes_table([n for i, b in enumerate(blocks) for n in b.passage_notes(i)])
    found = {r["block"]: r["data"] for r in repeats.note_rows(repeats._first_documents(notes, alphabet), 1)}
    kept = {i: b.flat[~b.covered(found.get(i, b""))].tobytes() for i, b in enumerate(blocks)}
    assert kept == {i: bytes(k) for i, k in windows_removed(raw, 50).items()}


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[j: j + 5]) for j in range(max(len(w) - 4, min(len(w), 1)))}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    for group_rows in (2, 2048):
        out = jaccard_join.link_documents(docs, "doc_id", "text", block_bytes=500, group_rows=group_rows)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out.collect()} == {i: (len(sets[i]), label[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(90, 91)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 91: 90}


def test_encoding_matches_the_tokenizers_library(docs, texts, spec):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in bpe.encode_texts(docs, "text", spec).collect():
        ids = known.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("letters", ["a", "ab", "acgt", "abcdefghijklmnopqrstuvwxyz", "éßñ漢字"])
def test_long_runs_of_letters_match_the_tokenizers_library(spec, letters):
    """Made-up words of up to 20,000 letters, which take more than the shared rounds."""
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = np.random.default_rng(9)
    texts = [" ".join("".join(draw.choice(list(letters), n)) for n in sizes) for sizes in ([20_000, 1, 300], [17, 18, 40], [999])]
    ids, counts = bpe.loaded(spec).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [known.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_keeps_every_id_once(docs, texts, spec):
    pieces = defaultdict(list)
    rows = packing.pack_documents(docs, "text", spec, 2).collect()
    for r in rows:
        assert r["length"] == 1 << r["bucket"] <= 4096 and r["offset"] == 0
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["tokens"], "<u4").tolist()))
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, t in texts.items():
        ids, _ = bpe.loaded(spec).encode([t])
        assert sum((x for _, x in sorted(pieces[i])), []) == [*ids.tolist(), 2]


def test_fingerprints_follow_the_order_of_the_text(docs, texts):
    a, b = sentence(11, 300), sentence(12, 300)
    like = lambda x, y: order_minhash.likeness(order_minhash.signature(x), order_minhash.signature(y))
    assert like(a, a) == like("", "") == 1 and like(a, b) < 0.1 < like(a, a[:1500] + b[:50]) and like(a, "") == 0
    rows = {r["doc_id"]: r for r in order_minhash.compare_neighbours(docs, "doc_id", "text").collect()}
    assert len(rows) == len(texts)
    for i, t in texts.items():
        t, other = t or "", texts[i - 1 if i else max(texts)] or ""
        assert rows[i]["edited"] == t[: len(t) - len(t) // 2] + other[: len(t) // 2]
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"]


def test_shards_are_even_and_gapless(spark, docs):
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).withColumn("hash", F.xxhash64("text"))
    sized = sized.unionByName(spark.range(3000).select(
        F.lit(7).cast("long").alias("doc_id"), F.lit("copy").alias("text"), F.lit("x").alias("shard"), F.lit("x").alias("block"),
        F.lit(20).cast("long").alias("size"), F.lit(1).cast("long").alias("hash")))
    rows, slots, loads = sharding.assign_shards(sized, "hash", "size", 4).collect(), defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert len(rows) == 3016 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    light = sorted(loads.values())[:3]
    assert max(light) - min(light) <= 40


@pytest.mark.parametrize("groups", [60, 20_000])
def test_only_groups_larger_than_a_shard_are_split(spark, groups):
    """Copies of equal size, one group with a third of all rows, and many of a few rows, on a small and a large table."""
    rows = spark.range(groups * 3).selectExpr("IF(id % 3 = 0, -1, id DIV 7) AS text", "100L + id % 11 AS size", "id")
    made = rows.withColumn("hash", F.xxhash64("text"))
    out = sharding.assign_shards(made, "hash", "size", 8)
    shards = out.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert sum(r["rows"] for r in shards) == 3 * groups and all(r["rows"] == r["slots"] == r["last"] + 1 for r in shards)
    sizes = [r["bytes"] for r in shards]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.05 * sum(sizes) / 8 + 110
    spread = {r["text"]: r["n"] for r in out.groupBy("text").agg(F.count_distinct("shard").alias("n")).where("n > 1").collect()}
    assert set(spread) == {-1}


def test_quality_measures_and_cascade(docs, texts):
    taken = {r["doc_id"]: r for r in docs.select("doc_id", *[c.alias(n) for n, c in quality_rules.measures(F.col("text")).items()]).collect()}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        at = defaultdict(list)
        for j in range(len(words) - 4):
            at[tuple(words[j: j + 5])].append(j)
        repeated = {k for v in at.values() if len(v) > 1 for j in v for k in range(j, j + 5)}
        assert (taken[i]["n_words"], taken[i]["word_chars"], taken[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    verdict = {r["doc_id"]: r["rejected_by"] for r in quality_rules.apply_rules(docs, quality_rules.standard_rules("text")).collect()}
    assert verdict[0] is None and verdict[7] and verdict[10] and verdict[13]


def test_toxicity_on_held_out_texts(spark):
    """The insults stand for toxic text and are made up for this test."""
    rows = [(i, sentence(100 + i, 40) + (" vile rotten" if i % 4 == 0 else ""), int(i % 8 == 0), int(i % 4 == 0)) for i in range(400)]
    made = spark.createDataFrame(rows + [(999, None, 0, None)], "doc_id long, text string, severe int, toxic int")
    chain = toxicity.fit_chain(made.where("doc_id < 300 OR doc_id = 999"), "text", ["severe", "toxic"])
    right = chain.score(made.where("doc_id >= 300"), "text").where("toxic IS NULL OR (p_toxic > 0.5) = (toxic = 1)").count()
    assert right >= 98


def test_rare_toxic_labels_are_learnt(spark):
    """One text in 100 is toxic, by insults made up for this test; a sixth of all labels is used."""
    made = spark.createDataFrame([(sentence(1000 + i, 30) + (" vile rotten" if i % 100 == 0 else ""), int(i % 3 == 0), int(i % 100 == 0))
                                  for i in range(6000)], "text string, short int, toxic int")
    drawn = toxicity.draw_labels(made, ["short", "toxic"], 1000)
    groups = {(r["short"], r["toxic"]): (r["n"], r["all"]) for r in drawn.groupBy("short", "toxic").agg(
        F.count("*").alias("n"), F.sum("_weight").alias("all")).collect()}
    assert groups[0, 1] == (40, 40) and groups[1, 1] == (20, 20) and 850 < sum(n for n, _ in groups.values()) < 1150
    assert abs(sum(w for _, w in groups.values()) - 6000) < 600
    chain = toxicity.fit_chain(made, "text", ["short", "toxic"], max_rows=1000)
    new = spark.createDataFrame([(sentence(9000 + i, 30) + (" vile rotten" if i % 2 else ""), i % 2) for i in range(100)], "text string, toxic int")
    assert chain.score(new, "text").where("(p_toxic > 0.5) = (toxic = 1)").count() >= 98


def test_url_rules_and_trees(spark):
    rules = [url_filter.UrlRule("allow", "com/"), url_filter.UrlRule("block", "bad.com/x/")]
    urls = ["http://A.com/x/1?q=1", "https://www.bad.com/x/y#z", "http://notbad.com/x/", "bad.com/x/", None, "", "http://bad.com", "x://b.org/p?a=1"]
    urls += [f"http://bad.com/x/{i}" for i in range(30)] + [f"http://good.com/{i}" for i in range(30)]
    rows = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url", rules).collect()
    got = {r["url"]: (r["host"], r["path"], r["rule"]) for r in rows}
    assert got["http://A.com/x/1?q=1"] == ("a.com", "/x/1", "com/") and got["https://www.bad.com/x/y#z"][2] == "bad.com/x/"
    assert got["http://notbad.com/x/"][2] == "com/" and got["bad.com/x/"] == got[None] == got[""] == ("", "", None)
    assert got["http://bad.com"] == ("bad.com", "", None) and {r["verdict"] for r in rows} == {"allow", "block"}


def test_url_trees_know_rare_suffixes_and_verdicts(spark):
    """Of 1,500 suffixes with two labelled URLs each, the last five are blocked."""
    labels = spark.range(3000).selectExpr("concat('http://host.s', 1000 + id % 1500, '/') AS url", "int(id % 1500 >= 1495) AS blocked")
    pages = spark.range(1500).selectExpr("id", "concat('http://host.s', 1000 + id, '/') AS url")
    rows = url_filter.filter_urls(pages, "url", [], labels, max_labelled=200).collect()
    assert len(rows) == 1500 and {r["id"] for r in rows if r["verdict"] == "block"} == set(range(1495, 1500))


def test_empty_tables(docs, spec):
    none = docs.where("doc_id < 0")
    assert substring_dedup.remove_repeated_words(none, "doc_id", "text").isEmpty()
    assert jaccard_join.link_documents(none, "doc_id", "text").isEmpty()
    assert bpe.encode_texts(none, "text", spec).isEmpty() and packing.pack_documents(none, "text", spec, 2).isEmpty()
    assert order_minhash.compare_neighbours(none, "doc_id", "text").isEmpty()
    assert quality_rules.apply_rules(none, quality_rules.standard_rules("text")).isEmpty()
    assert url_filter.filter_urls(none, "text", [url_filter.UrlRule("allow", "com/")]).isEmpty()
    assert sharding.assign_shards(none.selectExpr("doc_id", "1L AS size"), "doc_id", "size", 4).isEmpty()


def test_pipeline_keeps_columns_until_packing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and 0 < out.count() <= docs.count()
