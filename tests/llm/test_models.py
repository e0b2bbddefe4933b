"""Quality and toxicity on labelled texts made up for the test: plain words stand in for abuse."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from moodline.llm import quality, toxicity

WORDS = ["river", "stone", "garden", "window", "summer", "letter", "music", "bridge", "forest", "market"]
ABUSE = ["grumblefink", "snotwaggle"]


def corpus(kind):
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randint(20, 80))
        label = i % 3 == 0
        if kind == "toxic" and label:
            words.insert(rng.randrange(len(words)), rng.choice(ABUSE))
        if kind == "quality" and not label:
            words = [w + "###" for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, int(label)))
    return docs, labels


def held_out_accuracy(docs, labels, scores, threshold):
    held = [i for i, _ in docs if zlib.crc32(str(i).encode()) % 4 == 2]
    truth = dict(labels)
    return np.mean([(scores[i] >= threshold) == truth[i] for i in held])


def test_quality_of_held_out_texts(spark, make_docs):
    docs, labels = corpus("quality")
    frame = make_docs([*docs, (1000, None), (1001, ""), (1002, "river " * 50_000)])
    model = quality.train(frame, spark.createDataFrame([*labels, (1000, None)], "doc_id bigint, quality int"))
    scores = {r[0]: r[1] for r in frame.select("doc_id", quality.quality_score(frame, model)).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    assert scores[1000] == scores[1001]
    assert held_out_accuracy(docs, labels, scores, 0.7) > 0.97


def test_toxicity_of_held_out_and_disguised_texts(spark, make_docs):
    docs, labels = corpus("toxic")
    disguised = ["g r u m b l e f i n k", "grumb1efink", "$notwaggle", "grummmmblefink", "s.n.o.t.w.a.g.g.l.e"]
    clean = ["river stone 2024 garden", "room 101", ""]
    frame = make_docs([*docs, *((1000 + i, f"{t} river stone") for i, t in enumerate(disguised)), *((2000 + i, t) for i, t in enumerate(clean)), (3000, None)])
    model = toxicity.train(frame, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    scores = {r[0]: r[1] for r in frame.select("doc_id", toxicity.toxicity_score(frame, model)).collect()}
    assert held_out_accuracy(docs, labels, scores, 0.3) > 0.97
    assert all(scores[1000 + i] >= 0.3 for i in range(len(disguised)))
    assert all(scores[i] < 0.3 for i in (2000, 2001, 2002, 3000))


def test_disguised_words_at_the_end_of_a_sentence(spark, make_docs):
    docs, labels = corpus("toxic")
    word = ABUSE[0]
    spaced, doubled = " ".join(word), "".join(c + c for c in word)
    forms = [spaced, f'"{spaced}"', f"({spaced})", "_".join(word), doubled, "grumble-fink", "grum_blefink", "grummblefink"]
    ended = [f"river stone {form}{end}" for form in forms for end in ("", ".", "!", "?!", ",")]
    clean = ["river-stone.", "a b c d.", '"r i v e r"!', "letter_window", "summer!"]
    frame = make_docs([*docs, *((1000 + i, t) for i, t in enumerate(ended)), *((2000 + i, t) for i, t in enumerate(clean))])
    model = toxicity.train(frame, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    scores = {r[0]: r[1] for r in frame.select("doc_id", toxicity.toxicity_score(frame, model)).collect()}
    assert [t for i, t in enumerate(ended) if scores[1000 + i] < 0.3] == []
    assert [t for i, t in enumerate(clean) if scores[2000 + i] >= 0.3] == []


def test_words_anywhere_in_a_long_spaced_text(spark, make_docs):
    docs, _ = corpus("toxic")
    reader = toxicity.Reader(toxicity.character_model(make_docs(docs)))
    for before in range(40):
        spaced = " ".join("x" * (before % 4) + "river" * (before // 4) + ABUSE[0] + "stone" * 10)
        assert any(ABUSE[0] in word for word in reader.words(spaced)), before
    assert len("".join(reader.words(" ".join("riverstone" * 20_000)))) >= 10


def test_copies_of_a_toxic_text_do_not_make_its_plain_words_toxic(spark, make_docs):
    docs, labels = corpus("toxic")
    copies = [(1000 + i, f"lantern meadow {ABUSE[0]} harbour {WORDS[i % 10]}") for i in range(60)]
    frame = make_docs([*docs, *copies, (2000, "lantern meadow harbour"), (2001, f"lantern {ABUSE[1]}")])
    model = toxicity.train(frame, spark.createDataFrame([*labels, *((i, 1) for i, _ in copies)], "doc_id bigint, toxic int"))
    scores = {r[0]: r[1] for r in frame.select("doc_id", toxicity.toxicity_score(frame, model)).collect()}
    assert scores[2000] < 0.3 <= scores[2001]


def test_without_labels(spark, make_docs):
    frame = make_docs([(1, "river"), (2, None)])
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for found in (quality.quality_score(frame, quality.train(frame, none)), toxicity.toxicity_score(frame, toxicity.train(frame, none))):
        assert [r[0] for r in frame.select(found).collect()] == [0.5, 0.5]


def test_training_reads_each_text_twice(spark, tmp_path):
    """Once for the letters of all texts and once for the words of the sample."""
    reads = tmp_path / "reads"

    @F.udf("string")
    def noted(text):
        with reads.open("a") as f:
            f.write("x")
        return text

    rows = [(i, f"{'vile' if i % 2 else 'kind'} words number {i}", i % 2) for i in range(80)]  # made up for the test
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", noted("text").alias("text")), table.select("doc_id", "toxic"))
    assert model.weights
    assert len(reads.read_text()) <= 2 * len(rows)
