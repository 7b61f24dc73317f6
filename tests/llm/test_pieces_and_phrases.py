"""Piece encoding against the library, and collocations against plain counting, on texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from pitchscope.llm import phrases, pieces
from pitchscope.llm.tokens import tokenizer_file

MODEL = "piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, lang string, ids string, phrase string"
ROWS = [
    (1, "The cat sat on the mat. The cat sat on the mat!", "en", "x", "y"), (1, "The cat sat on the mat. The cat sat on the mat!", "en", "x", "y"),
    (2, None, "en", None, None), (3, "", "en", "x", "y"), (4, " \t\n ", None, "x", "y"), (5, "Çà  et\tlà, <s> ▁ 日本語 \x00 ÇÀ ET LÀ", None, "x", "y"),
    (None, "a a a a a a a; a b a b a b a b. THE CAT the\tcat, the  cat", "en", "x", "y"), (7, "no space " * 30_000, "de", "x", "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=tokenizer_file(MODEL))


def test_pieces_equal_the_library(library):
    encoder, draw = pieces.PieceEncoder(tokenizer_file(MODEL)), random.Random(4)
    known = list(encoder.id)
    texts = ["".join(draw.choice(known) for _ in range(draw.randint(1, 8))) for _ in range(3000)]
    texts += ["".join(draw.choice("ab  in\n\tthe▁é日") for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    texts += [sign * n for sign in ("a", " ", "=", "ab", "é", "日") for n in (1, 2, 17, 40, 301)]
    assert [encoder.encode(t).tolist() for t in texts] == library.encode(texts)


def test_encoded_tables_keep_rows_and_columns(docs, library):
    path = tokenizer_file(MODEL)
    got = pieces.decode_ids(pieces.encode_texts(docs, path), path)
    assert got.columns == ["doc_id", "lang", "phrase", "ids", "decoded"]
    want = Counter((i, lang, tuple(library.encode(t or "")), library.decode(library.encode(t or ""))) for i, t, lang, *_ in ROWS)
    assert Counter((r["doc_id"], r["lang"], tuple(r["ids"]), r["decoded"]) for r in got.collect()) == want
    assert pieces.encode_texts(docs.limit(0), path).count() == 0


def test_document_digests_equal_the_library(spark, docs, library, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    want = Counter()
    for i, text, *_ in ROWS:
        ids = library.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        want[i, len(ids), *digests] += 1
    assert Counter(map(tuple, pieces.document_pieces(spark, scratch_dir).collect())) == want


def _plain_collocations(rows, longest, least, percent):
    counts, words_of = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[k:k + n])) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    for (lang, words), a in frequent.items():
        if any(100 * f >= percent * a and g == lang and len(longer) > len(words)
               and any(longer[k:k + len(words)] == words for k in range(len(longer) - len(words) + 1)) for (g, longer), f in frequent.items()):
            continue
        score, k = min((1_000_000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
        yield lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], words_of[lang], score


@pytest.mark.parametrize(("longest", "least", "percent", "slice_bytes"), [(3, 2, 50, 60), (2, 1, 50, 1), (4, 2, 80, 1 << 23)])
def test_collocations_equal_plain_counting(docs, monkeypatch, longest, least, percent, slice_bytes):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    got = phrases.collocations(docs, longest, least, percent).collect()
    assert sorted(map(tuple, got)) == sorted(_plain_collocations(ROWS, longest, least, percent))


def test_huge_counts_are_exact(spark):
    a = 3_000_000_000
    assert spark.range(1).select(phrases.cut_score(*[phrases.F.lit(x) for x in (a, a + 1, a + 2)])).first()[0] == 10**6 * a * a // ((a + 1) * (a + 2))


def test_no_documents_give_no_collocations(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
