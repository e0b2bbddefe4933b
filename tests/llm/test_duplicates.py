"""Exact and near duplicates against brute force, on texts made up for the test."""

import hashlib
import random
import re

import pytest

from moodline.llm import chunk_recipes, components, ngram_join


def test_exact_duplicates(make_docs):
    long = "".join(random.Random(1).choice("abcdefgh 123\n") for _ in range(30_000))
    texts = [None, "", "a", "A", "a", long, long + "x", long, "x" + long, "z" * 20_000, "z" * 20_000, "🙂" * 9_000]
    rows = {r.doc_id: r for r in chunk_recipes.find_duplicates(make_docs(enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        r = rows[i]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), i == max(same))
        assert r.text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert chunk_recipes.find_duplicates(make_docs([])).count() == 0


def test_chunks_make_up_the_text(make_docs):
    text = "".join(random.Random(2).choice("ab cd\n") for _ in range(50_000))
    docs = make_docs([(1, text)])
    row = docs.select(chunk_recipes.chunks(docs["text"]).alias("c")).first()
    assert "".join(row.c) == text and len(row.c) > 5


def expected_groups(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set())
    group = list(range(len(texts)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                group[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(make_docs, words, percent):
    random_ = random.Random(words)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "one two", "One TWO", "É é", "é é"]
    for size in (8, 12, 25, 60, 150, 400):
        for _ in range(3):
            base = random_.choices(vocabulary, k=size)
            for edits in (0, 1, 1, 2, 3, 5, 9):
                copy = list(base)
                for _ in range(edits):
                    copy[random_.randrange(size)] = random_.choice(vocabulary)
                texts.append(" ".join(copy[: size - edits % 2]))
    rows = ngram_join.linked_groups(make_docs(enumerate(texts)), words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected_groups(texts, words, percent)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 999), (999, 1000), (7, 7)]
    found = {r.node: r.component_id for r in components.component_ids(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {**{i: 0 for i in range(301)}, 999: 999, 1000: 999}
