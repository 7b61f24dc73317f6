"""The text operators on small documents made up for the tests, odd rows included."""

import hashlib
import re
import zlib
from bisect import bisect_left, insort
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchscope.llm import language, merkle, minhash, mixing, packing, sharding, token_files, toxicity
from pitchscope.llm.storage import new_folder
from pitchscope.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string"
BASE = " ".join(f"word{k}" for k in range(60))
# Nulls, an empty text, blanks, repeated rows and ids, a very long text, and columns named like results.
ODD = [
    (1, BASE, "en", "a", "x", "y"), (2, BASE.replace("word7 ", "other "), "en", "a", "x", "y"), (3, BASE.upper(), "de", None, "x", "y"),
    (3, BASE.upper(), "de", None, "x", "y"), (4, None, None, "b", None, None), (5, "", "en", "b", "x", "y"), (6, " \n\t ", "en", "b", "x", "y"),
    (7, "One", "en", "c", "x", "y"), (7, "Two words", None, "c", "x", "y"), (None, "Çà et là, don't <|endoftext|>\n\n 日本 x", "fr", "c", "x", "y"),
    (9, "long text " * 20_000, "en", "c", "x", "y"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, *(x if x is not None else -1 for x in r)))


def _shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(spark, odd, words):
    sets = [(i, _shingles(text, words)) for i, text, *_ in ODD]
    group = {k: k for k in range(len(sets))}
    for a, b in combinations(range(len(sets)), 2):
        x, y = sets[a][1], sets[b][1]
        if x and y and 100 * len(x & y) >= 80 * len(x | y):
            old, new = group[b], group[a]
            group = {k: new if g == old else g for k, g in group.items()}
    ids = {g: min((sets[k][0] for k in group if group[k] == g and sets[k][0] is not None), default=None) for g in group.values()}
    want = [(i, len(s), ids[group[k]] if s else i) for k, (i, s) in enumerate(sets)]
    got = minhash.near_duplicates(odd, words).select("doc_id", "n_shingles", "component_id").collect()
    assert _by_id(map(tuple, got)) == _by_id(want)


def test_min_max_signatures_estimate_similarity():
    values = np.random.default_rng(3).integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = minhash.signature(values[:2000]), minhash.signature(values[500:2500])
    assert abs((a == b).mean() - 1500 / 2500) < 0.12


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_the_tokenizer(name):
    import pyarrow as pa
    encode = TextEncoder(tokenizer_file(name))
    signs = np.array([*"ab'sT .,\n\t 1é!\x1cÉ×Ω", "<|endoftext|>", "<|endof"])
    draw = np.random.default_rng(1)
    texts = [r[1] for r in ODD[:-1]] + ["".join(signs[draw.integers(0, len(signs), 20)]) for _ in range(2000)]
    got = [None] * len(texts)
    for row, ids, at in encode.encode(pa.array(texts, pa.string())):
        got[row:row + len(at) - 1] = [ids[a:b].tolist() for a, b in zip(at, at[1:], strict=False)]
    plain = Tokenizer.from_file(tokenizer_file(name))
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, odd, empty):
    path = tokenizer_file("word_bpe_49k.json")
    got = token_files.read_token_files(token_files.write_token_files(odd, new_folder(spark, "t"), path, end_id=2)).orderBy("start").collect()
    encode, start = TextEncoder(path), 0
    ordered = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for row, (doc_id, text, *_) in zip(got, ordered, strict=True):
        ids = np.array((encode.whole(text) if text else []) + [2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, new_folder(spark, "t"), path, end_id=2)).isEmpty()


def test_packed_ids_of_every_width():
    ids = np.random.default_rng(2).integers(0, 1 << 32, 70_001, dtype=np.uint64).astype(np.uint32)
    ranked, control, data = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(ranked, control, data, len(ids)) == ids).all()


def test_source_targets_fill_up_and_reshare(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000), ("c", 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, [3, 1, 2], 1.5, 2).collect()}
    # 3150 words: a is full at 200, c is empty, so b (1) and the null source (3) share 2950 until the latter is full at 2000.
    assert got == {"a": 200.0, "c": 0.0, None: 2000.0, "b": 950.0}


def test_mix_comes_near_its_targets(spark):
    rows = [(k, "ab"[k % 3 == 0], 1 + k * 7919 % 400) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    got = mixing.mix(docs, [3, 1], share=1.2)
    for r in got.groupBy("source").agg({"target": "first", "copies": "max"}).collect():
        taken = got.where(got.source == r["source"]).selectExpr("sum(size * copies)").first()[0]
        assert abs(taken - r["first(target)"]) <= 5 and r["max(copies)"] <= 2
    assert mixing.mix(docs.repartition(2), [3, 1], share=1.2).exceptAll(got).isEmpty()


@pytest.mark.parametrize("seed", range(4))
def test_mix_passes_over_a_document_that_does_not_fit(spark, seed):
    sizes = [400_000, *(1 + k * 7919 % 799 for k in range(3000))]
    docs = spark.createDataFrame([(k, "a", size) for k, size in enumerate(sizes)], "doc_id long, source string, size long")
    got = {r["doc_id"]: r["copies"] for r in mixing.mix(docs, [1], share=0.25, seed=seed).collect()}
    room = target = 0.25 * sum(sizes)
    order = docs.selectExpr("doc_id", f"shiftrightunsigned(xxhash64(doc_id, {seed}), 11) as u").orderBy("u").collect()
    want = set()
    for doc_id, _ in order:
        if sizes[doc_id] <= room:
            room -= sizes[doc_id]
            want.add(doc_id)
    drawn = {k for k, copies in got.items() if copies}
    assert want <= drawn and len(drawn - want) <= 1
    assert abs(sum(sizes[k] for k in drawn) - target) <= 5


def test_mix_of_odd_and_empty_tables(odd, empty):
    slim = lambda docs: docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    assert mixing.mix(slim(odd), [3, 1, 2], share=1.5).count() == len(ODD)
    assert mixing.mix(slim(empty), [3, 1, 2]).isEmpty()


def test_a_new_shard_only_takes_and_slots_have_no_gaps(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    placed = sharding.assign_shards(docs, [1, 1, 2], "doc_id", ["doc_id"]).withColumn("grown", sharding.rendezvous_shard(docs.doc_id, [1, 1, 2, 1]))
    rows = placed.collect()
    assert all(r["grown"] in (r["shard"], 3) for r in rows)
    for shard, part in ((0, 0.25), (1, 0.25), (2, 0.5)):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 5000 - part) < 0.03


def _best_fit(lengths, most):
    """Number of sequences that packing one document after the other, longest first, takes."""
    free = []
    for length in sorted(lengths, reverse=True):
        place = bisect_left(free, length)
        insort(free, (free.pop(place) if place < len(free) else most) - length)
    return len(free)


def test_packing_is_gapless_and_tight(spark, odd, empty):
    draw = np.random.default_rng(4).integers(1, 2049, 4000).tolist()
    pieces = spark.createDataFrame([(k, n) for k, n in enumerate(draw)], "doc_id long, length long")
    for table in (pieces, packing.token_pieces(odd, tokenizer_file("byte_bpe_50k.json"), 0, 2048)):
        rows = packing.pack(table, 2048, ["doc_id"]).orderBy("sequence_id", "offset").collect()
        assert len(rows) == table.count()
        ends = {}
        for r in rows:
            assert r["offset"] == ends.get(r["sequence_id"], 0)
            ends[r["sequence_id"]] = r["offset"] + r["length"]
        assert max(ends.values()) <= 2048 and len(ends) <= 1.005 * _best_fit([r["length"] for r in rows], 2048)
    assert packing.pack(empty.selectExpr("doc_id", "doc_id as length"), 2048, ["doc_id"]).isEmpty()


def test_fingerprints_tell_equality_and_place_edits():
    lines = [f"line {k} " + " ".join(f"w{k * j}" for j in range(1, 20)) for k in range(40)]
    text = "\n".join(lines)
    edited = "\n".join([*lines[:20], "a new line", *lines[21:]])
    a, b = merkle.fingerprint(text), merkle.fingerprint(edited)
    assert merkle.likeness(a, a) == 1 and 0.8 < merkle.likeness(a, b) < 1
    assert merkle.edited_paragraphs(a, b) == [20]
    assert merkle.fingerprint(None) == merkle.fingerprint("") != merkle.fingerprint(" ")
    assert merkle.likeness(a, merkle.fingerprint("nothing shared")) == 0 == merkle.likeness(a, merkle.fingerprint(""))


@pytest.mark.parametrize("text", [
    "again " * 5000, "a" * 200, "吾輩は猫である。名前はまだ無い。どこで生れたかとんと見当がつかぬ。" * 2,
    "".join(chr(0x4E00 + k * k % 5000) for k in range(3000))], ids=["one word", "one letter", "Japanese", "Chinese signs"])
def test_a_changed_end_leaves_most_of_a_fingerprint(text):
    quarter = len(text) // 4
    edited = text[:len(text) - quarter] + ("XYZ, another text. " * quarter)[:quarter]
    assert merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(edited)) > 0.5


def test_short_texts_have_several_runs():
    a, b = map(merkle.fingerprint, ("a dozen short words are enough, as runs begin short", "a dozen short words are enough, as runs begin with"))
    assert 0.3 < merkle.likeness(a, b) < 1


def test_each_document_meets_the_next(odd, empty):
    meet = lambda docs: merkle.with_next_text(
        docs, lambda i, text, after: {"doc_id": i, "own": hashlib.md5(text.encode()).hexdigest(), "after": hashlib.md5(after.encode()).hexdigest()},
        "doc_id long, own string, after string")
    ordered = sorted(((i, t or "") for i, t, *_ in ODD), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    digest = lambda t: hashlib.md5(t.encode()).hexdigest()
    want = [(i, digest(t), digest(ordered[(k + 1) % len(ordered)][1])) for k, (i, t) in enumerate(ordered)]
    assert sorted(map(tuple, meet(odd).collect()), key=str) == sorted(want, key=str)
    assert meet(empty).isEmpty()


def test_languages_held_out_and_odd_rows(spark, data_dir, odd, empty):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learnt = language.learn_languages(docs.where(~language.held_out(docs.doc_id)))
    rows = language.classify(docs.where(language.held_out(docs.doc_id)), learnt, ["doc_id", "lang"]).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    got = language.classify(odd, learnt, ["doc_id"]).collect()
    assert len(got) == len(ODD) and sum(r["lang_pred"] == "und" and r["score"] == 0 for r in got) == 3
    assert language.classify(odd, language.learn_languages(empty), ["doc_id"]).where("lang_pred != 'und'").isEmpty()


def test_the_language_of_a_very_long_text_is_clear(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learnt = language.learn_languages(docs.where(~language.held_out(docs.doc_id)))
    words = " ".join(r["text"] for r in docs.where(language.held_out(docs.doc_id) & (docs.lang == "en")).orderBy("doc_id").collect()).split()
    draw = np.random.default_rng(8).integers(0, len(words) - 20, 60_000)
    long = " ".join(" ".join(words[k:k + 20]) for k in draw)
    texts = spark.createDataFrame([(1, long[:100_000]), (2, long)], "doc_id long, text string")
    short, whole = language.classify(texts, learnt, ["doc_id"]).orderBy("doc_id").collect()
    assert len(long) > 5_000_000 and whole["lang_pred"] == "en" and whole["clear"]
    assert abs(whole["score"] - short["score"]) < 0.1 * short["score"]


def test_one_rule_of_clarity_for_texts_of_any_length(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    learnt = language.learn_languages(docs.where(~language.held_out(docs.doc_id)))
    english = " ".join(r["text"] for r in docs.where(language.held_out(docs.doc_id) & (docs.lang == "en")).orderBy("doc_id").collect())
    lengths = [100, 199, 200, 100_000]
    texts = spark.createDataFrame([(n, (english * 10)[:n]) for n in lengths] + [(0, "ok")], "doc_id long, text string")
    rows = language.classify(texts, learnt, ["doc_id"]).collect()
    assert {r["doc_id"] for r in rows if r["clear"]} == set(lengths)
    assert all(r["clear"] == (r["score"] >= language.CLEAR_MARGIN) for r in rows)


def test_a_shared_opening_does_not_fill_the_dictionaries(spark):
    opening = "permission is granted to everyone " * 40
    rows = [(k, opening + f"{word}{k} " * 3000, lang) for k in range(100) for lang, word in (("de", "wort"), ("fr", "mot"))]
    learnt = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for lang, content in learnt:
        assert content.count(b"permission") < 0.2 * len(content) / len("permission is granted to everyone "), lang


def test_toxicity_on_unseen_documents_and_odd_rows(spark, data_dir, odd, empty):
    root = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), toxicity.labelled_categories(spark, root)
    chain = toxicity.learn_chain(docs, labels.where("doc_id % 3 != 0"), toxicity.CATEGORIES)
    rows = (toxicity.score(docs.where("doc_id % 3 = 0"), chain, ["low", "bad"], ["doc_id"]).join(labels, "doc_id")
            .groupBy("toxic").agg({"*": "count"}).collect())
    flagged = {r["toxic"]: r[1] for r in toxicity.score(docs.where("doc_id % 3 = 0"), chain, ["low", "bad"], ["doc_id"])
               .where("bad >= 0.5").join(labels, "doc_id").groupBy("toxic").count().collect()}
    total = {r["toxic"]: r[1] for r in rows}
    assert flagged[1] >= 0.85 * total[1] and flagged.get(0, 0) <= 0.01 * total[0]
    assert toxicity.score(odd, chain, ["low", "bad"], ["doc_id", "size"]).where("bad BETWEEN 0 AND 1").count() == len(ODD)
    unlabelled = toxicity.learn_chain(odd, labels.where("false"), toxicity.CATEGORIES)
    assert toxicity.score(odd, unlabelled, ["low", "bad"], ["doc_id"]).where("abs(bad - 0.5) > 0.001").isEmpty()
    assert toxicity.score(empty, chain, ["low", "bad"], ["doc_id"]).isEmpty()


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([("½ ² ① 7",), ("ª",), ("the cat",)], "text string")
    found = language.classify(docs, [("en", b" the cat and the dog ")], ["text"]).select("text", "lang_pred").collect()
    assert dict(found) == {"½ ² ① 7": "und", "ª": "en", "the cat": "en"}
