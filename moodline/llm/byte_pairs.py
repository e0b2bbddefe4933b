"""Byte-level BPE encoding and decoding of whole texts, merged in batched numpy rounds.

The symbols of many words lie in one flat array. Every round finds each word's
lowest-ranked adjacent pair, by binary search over the vocabulary's sorted pair keys,
and merges it everywhere in the word; only pairs next to a merge are looked up again.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from moodline.llm.batches import list_slices, map_text_arrays, ship_file
from moodline.llm.word_cache import WordCache, gather

#: How byte-level tokenizers cut a text before merging: contractions, letters, digits, signs, white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CLOSING = list(".,;:!?")
#: White space that a cut at single spaces would divide differently from WORDS.
LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")
#: Bytes of text, or numbers of ids, that a task works on at a time.
SLICE_BYTES = 4 << 20
SLICE_IDS = 1 << 20
NO_PAIR = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else the next free one from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairs:
    """A byte-level BPE vocabulary (a tokenizers ``.json`` file) as sorted arrays."""

    def __init__(self, data: bytes, normalized: bool = False):
        """``normalized``: whoever calls ``merge`` applies the file's normalizer and cuts words by its pattern."""
        spec = json.loads(data)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        added = spec.get("added_tokens", [])
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added) or (spec.get("normalizer") and not normalized):
            raise ValueError("only vocabularies without a normalizer and with plain added tokens are read")
        self.size = max([*vocab.values(), *(t["id"] for t in added)]) + 1
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self.last_byte_ids = np.array([vocab[c + suffix] for c in letters], np.int64)
        self.special = {t["content"]: t["id"] for t in added}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if added else None

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank]

        content = [b""] * self.size
        for token, i in vocab.items():
            content[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.special.items():
            content[i] = token.encode()
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.content_length = np.array([len(c) for c in content], np.int64)
        self.content_start = np.cumsum(self.content_length) - self.content_length

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NO_PAIR)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words, in one array, and the number of ids of each word."""
        column = pa.concat_arrays([words.cast(pa.large_string())])
        sizes = pc.binary_length(column).to_numpy()
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[: sizes.sum()]
        symbols = self.byte_ids[data]
        last = (np.cumsum(sizes) - 1)[sizes > 0]
        symbols[last] = self.last_byte_ids[data[last]]
        word = np.repeat(np.arange(len(words)), sizes)
        ranks = np.full(len(symbols), NO_PAIR, np.int32)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            over = lowest == NO_PAIR
            if over.any():
                finished.append((word[over], symbols[over]))
                word, symbols, ranks, lowest = (x[~over] for x in (word, symbols, ranks, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # In a run like "aaa" pairs overlap: from the left, every second one is merged.
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            at = at - np.arange(len(at))
            touched = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(touched + 1, len(symbols) - 1)
            joined = (after > touched) & (word[touched] == word[after])
            ranks[touched] = np.where(joined, self.pair_ranks(symbols[touched], symbols[after]), NO_PAIR)
        if not finished:
            return np.empty(0, np.int64), np.zeros(len(words), np.int64)
        word = np.concatenate([w for w, _ in finished])
        symbols = np.concatenate([s for _, s in finished])
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts as ``parts`` names them, and the number of ids of each."""
        # Most parts are one word, or one and a closing sign; only the others are cut by pattern.
        last = pc.utf8_slice_codeunits(parts, -1)
        closed = pc.and_(pc.is_in(last, value_set=pa.array(CLOSING)), pc.utf8_is_alpha(pc.utf8_slice_codeunits(parts, 0, -1)))
        closed = closed.to_numpy(zero_copy_only=False)
        plain = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False) | closed
        stems = pc.if_else(pa.array(closed), pc.utf8_slice_codeunits(parts, 0, -1), parts).filter(pa.array(plain))
        stems = pc.binary_join_element_wise("", stems, " ").dictionary_encode()
        rest: list[str] = list(CLOSING)
        special: dict[int, int] = {}
        counts = 1 + closed.astype(np.int64)
        other = np.flatnonzero(~plain)
        for i, part in zip(other, parts.take(pa.array(other)).to_pylist()):
            text = part[1:] if part[:1] == " " else " " + part
            if text in self.special:
                special[len(rest)] = self.special[text]
                found = ["a"]  # its one id is put in below
            else:
                found = WORDS.findall(text)
            rest += found
            counts[i] = len(found)
        # Words in the order of the parts, as places among the distinct stems and then the rest.
        ends = np.cumsum(counts)
        words = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
        starts, known = ends - counts, len(stems.dictionary)
        words[starts[plain]] = stems.indices.to_numpy()
        words[starts[closed] + 1] = known + pc.index_in(last.filter(pa.array(closed)), value_set=pa.array(CLOSING)).to_numpy(zero_copy_only=False)
        words[np.repeat(~plain, counts)] = known + np.arange(len(CLOSING), len(rest))
        ids, lengths = self.merge(pa.concat_arrays([stems.dictionary, pa.array(rest, pa.string())]))
        first = np.cumsum(lengths) - lengths
        for place, token in special.items():
            ids[first[known + place]] = token
        total = np.concatenate([[0], np.cumsum(lengths[words])])
        return gather(ids, first[words], lengths[words]), np.diff(total[ends], prepend=0)

    def split(self, text: str) -> list[str]:
        """Cut a text that ``is_odd`` into parts that encode on their own, each marked by a leading space."""
        if self.special_split and (pieces := self.special_split.split(text))[1:]:
            return [part for piece in pieces if piece for part in ([" " + piece] if piece in self.special else self.split(piece))]
        return [" " + word for word in WORDS.findall(text)]

    def is_odd(self, text: str) -> bool:
        """Whether a text cannot be cut at single spaces: it names a special token or has a long gap."""
        return bool(LONG_GAP.search(text) or self.special_split and self.special_split.search(text))

    def parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Parts of all texts that encode on their own; where each text's parts start, and their number.

        A part after a single space stands without it; any other part is marked by a leading space.
        """
        odd = [self.split(t) if self.is_odd(t) else None for t in texts.to_pylist()]
        plain = pc.if_else(pa.array([o is None for o in odd], pa.bool_()), texts, "")
        cut = pc.split_pattern(plain, " ")
        words, offsets = cut.flatten(), cut.offsets.to_numpy() - cut.offsets[0].as_py()
        first = np.zeros(len(words), bool)
        first[offsets[:-1]] = True
        words = pc.replace_with_mask(words, pa.array(first), pc.binary_join_element_wise("", words.filter(pa.array(first)), " "))
        starts, counts = offsets[:-1].astype(np.int64), np.diff(offsets).astype(np.int64)
        more: list[str] = []
        for i, parts in enumerate(odd):
            if parts is not None:
                starts[i], counts[i] = len(words) + len(more), len(parts)
                more += parts
        return pa.concat_arrays([words, pa.array(more, words.type)]), starts, counts

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts of id lists that end at ``ends``; unknown ids are passed over, broken UTF-8 reads U+FFFD."""
        known = (ids >= 0) & (ids < self.size)
        ids = np.where(known, ids, 0)
        lengths = np.where(known, self.content_length[ids], 0)
        data = gather(self.content, self.content_start[ids], lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], ends])].astype(np.int64)
        raw = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return raw.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in raw.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _vocabulary(data: bytes) -> BytePairs:
    return BytePairs(data)


def encode(
    df: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), with_decoded: bool = False
) -> DataFrame:
    """Columns ``keep`` and ``token_ids array<int>`` of every whole text.

    Equals the tokenizers library without added special tokens; their strings inside a
    text give their ids. NULL and empty texts give an empty list. One row per input row.
    ``with_decoded`` adds what ``decode`` makes of the ids, without sending them to another worker.
    """
    shipped = ship_file(df.sparkSession, vocabulary)
    caches: list[WordCache] = []  # every task unpickles its own empty list

    def work(texts: pa.Array) -> list[pa.Array]:
        pairs = _vocabulary(shipped.value)
        if not caches:
            caches.append(WordCache(pairs.encode_parts))
        ids, lengths = caches[0].ids(*pairs.parts(texts))
        ends = np.cumsum(lengths)
        lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids)
        return [lists, pairs.decode(ids, ends)] if with_decoded else [lists]

    return map_text_arrays(df, text, work, "token_ids array<int>" + ", decoded string" * with_decoded, keep, SLICE_BYTES)


def decode(df: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id", "token_ids")) -> DataFrame:
    """Columns ``keep`` and the ``decoded`` text of ``token_ids``, special tokens included; a NULL list gives an empty text."""
    shipped = ship_file(df.sparkSession, vocabulary)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema) + ", decoded string"

    def run(batches):
        pairs = _vocabulary(shipped.value)
        for batch in list_slices(batches, "_ids", SLICE_IDS):
            lists = batch.column("_ids")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            ids = pc.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pairs.decode(ids, ends)], names=[*keep, "decoded"])

    return df.select(*keep, df["token_ids"].alias("_ids")).mapInArrow(run, schema)
