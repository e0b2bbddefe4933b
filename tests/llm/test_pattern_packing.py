"""Packing of whole documents, on texts made up for the test."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from moodline.llm.pattern_packing import best_fit, pack_whole, plan_sequences


def test_every_token_has_one_place_and_only_long_documents_are_cut(make_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "a  b ", "<|endoftext|> x", "word " * 900, "x y" * 127, *(f"some words{' and more' * (i % 97)}" for i in range(400))]
    sequences: dict[int, list] = {}
    pieces: dict[int, list] = {}
    for r in pack_whole(make_docs(enumerate(texts)).repartition(5), path, end_id=2, capacity=256).collect():
        sequences.setdefault(r.sequence_id, []).append(r)
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            assert n == 0 or r.length == 256
            at += r.length
        assert at == len(ids) and len(pieces[i]) == -(-len(ids) // 256)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    tokens = sum(r.length for held in sequences.values() for r in held)
    assert len(sequences) <= 1.04 * tokens / 256 + 1


def test_plans_meet_demand_and_waste_little():
    random = np.random.default_rng(3)
    for size in (1, 50, 20_000, 3_000_000):
        lengths = np.minimum(random.lognormal(4, 1, 2_000).astype(int) + 1, 256)
        demand = np.bincount(lengths, minlength=257) * size // 50
        plan = plan_sequences(demand)
        assert (sum((p * n for p, n in plan), np.zeros(257, int)) == demand).all()
        assert all(p @ np.arange(257) <= 256 and n > 0 for p, n in plan)
        filled = demand @ np.arange(257) / 256
        assert sum(n for _, n in plan) <= 1.01 * filled + 2
    assert plan_sequences(np.zeros(257, int)) == []


def test_best_fit_fills_the_least_room():
    left = np.zeros(11, int)
    left[[7, 6, 4, 3]] = 1
    assert sorted(tuple(np.flatnonzero(p)) for p, _ in best_fit(left)) == [(3, 7), (4, 6)]


def test_no_documents(make_docs, tokenizer_dir):
    assert pack_whole(make_docs([]), os.path.join(tokenizer_dir, "byte_bpe_50k.json"), 2).count() == 0
