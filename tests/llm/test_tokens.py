"""Token operations against the tokenizer libraries, on odd texts made up for the test."""

import os
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from moodline.llm import byte_pairs, packing, token_counts
from moodline.llm.batches import list_slices
from moodline.llm.word_cache import WordCache

ODD = [
    None, "", " ", "   ", "\n", "x ", " x", "a  b   c ", "x \n y\n\n\n z", "x\n ", "don't WE'LL 's", "aaaaaaa aaa", "tab\t\tx",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>c", "</s> <s> <unk>", "\x1ca\x1c \x85 b", "ééé ñ 漢字 🙂🙂 é", "▁▁ x ▁", "a　b\xa0c",
    "word " * 3000, "z" * 5000, "a" * 2047,
]


def test_encode_and_decode_like_the_library(make_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = byte_pairs.encode(make_docs(enumerate(ODD)), path)
    rows = byte_pairs.decode(encoded, path).collect()
    assert len(rows) == len(ODD)
    assert sorted(byte_pairs.encode(make_docs(enumerate(ODD)), path, with_decoded=True).collect()) == sorted(rows)
    for r in rows:
        text = ODD[r.doc_id] or ""
        assert r.token_ids == library.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_words_of_many_alphabets_like_the_library(tokenizer_dir):
    """Parts of random signs, made up for the test."""
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pairs = byte_pairs.BytePairs(open(path, "rb").read())
    random = np.random.default_rng(9)
    signs = [*"abcXYZ'’.,;:!?-_ \n\t019", "é", "Ñ", "ß", "漢", "ひ", "د", "्", "ª", "²", "Ⅷ", "🙂", "\u200d", "\xa0", "ʰ", "'s", "'ll ", "  "]
    texts = ["".join(random.choice(signs, random.integers(1, 40))) for _ in range(3000)]
    cache = WordCache(pairs.encode_parts, max_words=3000)
    for at in range(0, len(texts), 500):
        some = texts[at : at + 500]
        ids, lengths = cache.ids(*pairs.parts(pa.array(some)))
        expected = [e.ids for e in library.encode_batch(some, add_special_tokens=False)]
        assert np.split(ids, np.cumsum(lengths)[:-1])[0].tolist() == expected[0]
        assert ids.tolist() == [i for e in expected for i in e] and lengths.tolist() == list(map(len, expected))


def test_large_batches_are_cut_into_slices():
    batch = pa.record_batch({"ids": pa.array([[1] * 3, None, [], [2] * 9, [3] * 2, [4]], pa.list_(pa.int32()))})
    slices = list(list_slices([batch], "ids", 4))
    assert pa.Table.from_batches(slices).to_pylist() == batch.to_pylist()
    assert max(len(s.column("ids").flatten()) for s in slices) <= 4 + 9 and len(slices) > 1


def test_count_like_the_library(make_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in token_counts.count_tokens(make_docs(enumerate(ODD)), path).collect():
        text = ODD[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text)))


def test_word_cache_starts_anew_when_full():
    cache = WordCache(lambda words: (np.array([ord(w.as_py()) for w in words], np.int32), np.ones(len(words), np.int64)), max_words=2)
    for text in ("ab", "bc", "abcd", ""):
        ids, lengths = cache.ids(pa.array(list(text), pa.string()), np.array([0]), np.array([len(text)]))
        assert ids.tolist() == [ord(c) for c in text] and lengths.tolist() == [len(text)]


def test_packing_places_every_token_once(make_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, *(f"some words {'and more ' * (i % 37)}" for i in range(300))]
    rows = packing.pack_documents(make_docs(enumerate(texts)), path, end_id=1, capacity=256).collect()
    sequences: dict[int, list] = {}
    pieces: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    tokens = sum(r.length for r in rows)
    assert len(sequences) <= 1.05 * tokens / 256 + 1


def test_patterns_meet_demand_exactly():
    random = np.random.default_rng(3)
    for _ in range(20):
        widths = np.unique(random.integers(1, 65, 20))
        demand = random.integers(1, 500, len(widths))
        plan = packing.plan_patterns(widths, demand, 64)
        assert (sum(p * n for p, n in plan) == demand).all()
        assert all(p @ widths <= 64 for p, _ in plan)
    assert packing.plan_patterns(np.empty(0, int), np.empty(0, int), 64) == []


def test_empty_tables(make_docs, tokenizer_dir):
    none = make_docs([])
    assert packing.pack_documents(none, os.path.join(tokenizer_dir, "word_bpe_49k.json"), 1).count() == 0
    assert byte_pairs.encode(none, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0


def test_pieces_of_every_length_are_planned_and_packed(spark):
    pieces = spark.range(4096).selectExpr("id AS doc_id", "0L AS start", "1 + id % 2048 AS length")
    used = packing.pack(pieces).groupBy("sequence_id").agg({"length": "sum", "*": "count"}).toDF("sequence_id", "tokens", "pieces").toPandas()
    assert used["pieces"].sum() == 4096 and used["tokens"].max() <= 2048
    assert len(used) <= 1.01 * used["tokens"].sum() / 2048
