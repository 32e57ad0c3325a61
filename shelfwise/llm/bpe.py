"""Byte-level BPE encoding and decoding of whole texts.

Every Arrow batch is one merge problem. Its distinct words are laid out in one symbol array, an
index maps each mergeable pair to all its positions, and the ranks present are applied in ascending
order; each merge touches only the positions listed for its pair and files the new neighbours under
their own ranks. Documents are then assembled from the finished words, so a word costs its merges
once per batch however often it occurs.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.groups import limit_batches

# A text may be cut before a single space between two visible characters: no word spans that place.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
# A Latin word, alone or before a full stop or comma: it needs no look at a vocabulary's split pattern.
PLAIN = "^[A-Za-zªµºÀ-ÖØ-öø-ÿ]+[,.]?$"
# Words remembered between batches; with more, a task starts anew.
WORDS_KEPT = 300_000
SLICE_ROWS = 1000
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters stand for themselves, all other bytes follow from code point 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class ByteBpe:
    """A byte-level BPE vocabulary (tokenizers' JSON format) that encodes and decodes batches of texts.

    ``word_end`` marks the last symbol of a word in vocabularies that drop white space.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        self.size = max([*vocab.values(), *self.special.values()]) + 1
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merges = list(zip(left.tolist(), right.tolist(), [vocab[a + b] for a, b in pairs]))
        codes = left * (self.size + 1) + right
        self.code_rank = np.argsort(codes)
        self.codes = codes[self.code_rank]

        symbols = byte_symbols()
        self.first_ids = np.array([vocab[s] for s in symbols])
        self.last_ids = np.array([vocab[s + self.word_end] for s in symbols])
        byte_of = {s: b for b, s in enumerate(symbols)}
        tokens = [b""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            tokens[i] = bytes(byte_of[c] for c in token)
        self.byte_ends = np.append(0, np.cumsum([len(t) for t in tokens]))
        self.byte_data = np.frombuffer(b"".join(tokens), np.uint8)
        self.forget_pieces()
        self.forget_words()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols; ``NO_RANK`` for pairs that never merge."""
        code = left * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.code_rank[at], NO_RANK)

    def merge_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's begin, with the end of the last."""
        if not len(words):
            return np.zeros(1, np.int64), np.empty(0, np.int32)
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        ends = offsets[1:] - offsets[0]
        n, none = int(ends[-1]), self.size
        symbol = np.append(self.first_ids[data], none)
        symbol[ends - 1] = self.last_ids[data[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], before[np.append(0, ends[:-1])], after[n] = n, n, n

        rank = self.ranks(symbol[:n], symbol[after[:n]])
        order = np.argsort(rank, kind="stable")
        present, first = np.unique(rank[order], return_index=True)
        start = dict(zip(present.tolist(), np.split(order, first[1:])))
        start.pop(NO_RANK, None)
        added: dict[int, list[int]] = {}
        waiting = sorted(start)
        while waiting:
            r = heapq.heappop(waiting)
            a, b, new = self.merges[r]
            at = start.pop(r, None)
            if r in added:
                more = np.array(added.pop(r))
                at = np.unique(more if at is None else np.concatenate([at, more]))
            to = after[at]
            live = (symbol[at] == a) & (symbol[to] == b)
            at, to = at[live], to[live]
            if a == b:
                at, to = leftmost_first(at, to)
            if not len(at):
                continue
            symbol[at], symbol[to] = new, -1
            then = after[to]
            after[at], before[then] = then, at
            near = np.concatenate([before[at], at])
            near = near[near != n]
            ranks = self.ranks(symbol[near], symbol[after[near]])
            mergeable = ranks != NO_RANK
            for q, p in zip(ranks[mergeable].tolist(), near[mergeable].tolist()):
                if q in added:
                    added[q].append(p)
                else:
                    added[q] = [p]
                    if q not in start:
                        heapq.heappush(waiting, q)
        live = symbol[:n] >= 0
        return np.append(0, np.cumsum(live)[ends - 1]), symbol[:n][live].astype(np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null or empty text has none."""
        texts = pc.fill_null(texts, "")
        cut = pc.split_pattern(texts, " ")
        if not self.word_end:
            words = pc.unique(cut.flatten())
            words = words.filter(pc.invert(pc.match_substring_regex(words, PLAIN))).to_pylist()
            odd = [w for w in words if not w or w[0].isspace() or w[-1].isspace()]
            if odd:
                holds = pc.is_in(cut.flatten(), pa.array(odd)).to_numpy(zero_copy_only=False)
                rows = np.unique(np.searchsorted(cut.offsets.to_numpy(), np.flatnonzero(holds), side="right") - 1)
                mended = pa.array([pieces(texts[r].as_py()) for r in rows.tolist()], pa.list_(pa.string()))
                order = np.arange(len(cut))
                order[rows] = len(cut) + np.arange(len(rows))
                cut = pa.concat_arrays([cut, mended]).take(pa.array(order))
        offsets, flat = cut.offsets.to_numpy(), cut.flatten().dictionary_encode()
        at, words = flat.indices.to_numpy(), flat.dictionary
        if len(self.ends) > WORDS_KEPT:
            self.forget_pieces()
        if len(self.merged) > WORDS_KEPT:
            self.forget_words()
        known = self.look_up(words, " ")
        if not self.word_end:  # else a word is the same with and without a space before it
            first = offsets[:-1][np.diff(offsets) > 0]
            heads, place = np.unique(at[first], return_inverse=True)
            at = at.copy()
            at[first] = len(words) + place
            known = np.concatenate([known, self.look_up(words.take(pa.array(heads)), "")])
        ends, ids = gathered(self.ends, self.ids, np.diff(offsets), known[at])
        return pa.ListArray.from_arrays(ends.astype(np.int32), ids)

    def forget_pieces(self) -> None:
        self.known = {space: (pa.array([], pa.string()), np.empty(0, np.int64)) for space in (" ", "")}
        self.ends, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def forget_words(self) -> None:
        self.merged = pa.array([], pa.string())
        self.merged_ends, self.merged_ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def look_up(self, pieces: pa.StringArray, space: str) -> np.ndarray:
        """Where the ids of each piece that follows ``space`` are kept."""
        known, places = self.known[space]
        new, at = numbered(pieces, known)
        if len(new):
            words, sizes, word_at = self.words(new, space)
            new_words, word = numbered(words, self.merged)
            ends, ids = self.merge_words(new_words)
            self.merged = pa.concat_arrays([self.merged, new_words])
            self.merged_ends = np.append(self.merged_ends, self.merged_ends[-1] + ends[1:])
            self.merged_ids = np.append(self.merged_ids, ids)
            special = np.array([*self.special.values()], np.int32)
            ends = np.append(self.merged_ends, self.merged_ends[-1] + 1 + np.arange(len(special)))
            word = np.append(word, len(self.merged) + np.arange(len(special)))
            ends, ids = gathered(ends, np.append(self.merged_ids, special), sizes, word[word_at])
            places = np.append(places, len(self.ends) - 1 + np.arange(len(new)))
            self.known[space] = pa.concat_arrays([known, new]), places
            self.ends, self.ids = np.append(self.ends, self.ends[-1] + ends[1:]), np.append(self.ids, ids)
        return places[at]

    def words(self, pieces: pa.StringArray, space: str) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """The distinct words in pieces of text that follow ``space``, how many words each piece has, and their
        numbers. The numbers after those of the words stand for the special tokens."""
        plain = pc.match_substring_regex(pieces, PLAIN)
        simple, plain = pieces.filter(plain), plain.to_numpy(zero_copy_only=False)
        stems = pc.utf8_rtrim(simple, ",.")
        stems = pc.utf8_lower(stems) if self.word_end else pc.binary_join_element_wise(space, stems, "")
        other = [self.parts(p, space) for p in pieces.filter(pa.array(~plain)).to_pylist()]
        parts = [p for own in other for p in own]
        words = pa.concat_arrays([stems, pa.array([",", "."]), pa.array([p if isinstance(p, str) else "," for p in parts], pa.string())])
        words = words.dictionary_encode()
        number = words.indices.to_numpy().astype(np.int64)
        stem, comma, stop, rest = np.split(number, [len(stems), len(stems) + 1, len(stems) + 2])
        special = {i: len(words.dictionary) + k for k, i in enumerate(self.special.values())}
        for k, p in enumerate(parts):
            if isinstance(p, int):
                rest[k] = special[p]

        with_comma, with_stop = (pc.ends_with(simple, c).to_numpy(zero_copy_only=False) for c in ",.")
        sizes = np.empty(len(pieces), np.int64)
        sizes[plain], sizes[~plain] = 1 + (with_comma | with_stop), [len(own) for own in other]
        first = (np.cumsum(sizes) - sizes)[plain]
        at = np.full(sizes.sum(), -1)
        at[first], at[first[with_comma] + 1], at[first[with_stop] + 1] = stem, comma, stop
        at[at < 0] = rest
        return words.dictionary, sizes, at

    def parts(self, piece: str, space: str) -> list[str | int]:
        """The words in a piece of text that follows ``space``, and the ids of special tokens in it."""
        piece = piece if self.word_end else space + piece
        if "<" not in piece or not self.special_split:
            return self.split(piece)
        return [p for s in self.special_split.split(piece) if s
                for p in ([self.special[s]] if s in self.special else self.split(s))]

    def split(self, text: str) -> list[str]:
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [text[i:j] for _, (i, j) in self.pre_tokenizer.pre_tokenize_str(text)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that form no characters become replacement characters."""
        ids = ids.fill_null([]) if ids.null_count else ids
        ends, data = gathered(self.byte_ends, self.byte_data, np.diff(ids.offsets.to_numpy()), ids.flatten().to_numpy())
        data = data.tobytes()
        return pa.array([data[i:j].decode("utf-8", "replace") for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())],
                        pa.string())


def numbered(values: pa.StringArray, known: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The values that are not ``known`` yet, and the number of each value once these are added at its end."""
    at = pc.index_in(values, known)
    new = at.is_null().to_numpy(zero_copy_only=False)
    at = at.fill_null(0).to_numpy().astype(np.int64)
    at[new] = len(known) + np.arange(new.sum())
    return values.filter(pa.array(new)), at


def gathered(starts: np.ndarray, values: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join runs of ``values``: the runs ``at``, of which each result takes the next ``sizes``."""
    length = np.diff(starts)[at]
    ends = np.append(0, np.cumsum(length))
    joined = values[np.repeat(starts[at] - ends[:-1], length) + np.arange(ends[-1])]
    return ends[np.append(0, np.cumsum(sizes))], joined


def leftmost_first(at: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In a run of one symbol, pairs overlap: each pair is taken unless the one before it was."""
    taken, last = [], -1
    for k, (p, q) in enumerate(zip(at.tolist(), to.tolist())):
        if p != last:
            taken.append(k)
            last = q
    return at[taken], to[taken]


def pieces(text: str) -> list[str]:
    """A text's pieces; each but the first follows a space that is left out."""
    if not text:
        return []
    first, *rest = WORD_START.split(text)
    return [first, *(p[1:] for p in rest)]


def by_slice(function, rows: pa.Array) -> pa.Array:
    """Apply a function a few rows at a time, to bound the memory it needs."""
    return pa.concat_arrays([function(rows.slice(k, SLICE_ROWS)) for k in range(0, max(len(rows), 1), SLICE_ROWS)])


@lru_cache(maxsize=2)
def load(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def bpe_columns(spark: SparkSession, vocabulary: str):
    """Two functions on columns for the vocabulary file: ``encode(text) -> array<int>`` and
    ``decode(ids) -> string``.

    Whole texts are encoded; a null text counts as empty and has no ids, and null ids decode to an
    empty text. Strings of special tokens inside a text become those tokens.
    """
    limit_batches(spark)
    with open(vocabulary, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode_batch(text: pa.Array) -> pa.Array:
        return by_slice(load(shared.value).encode, text)

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return by_slice(load(shared.value).decode, ids)

    # Not marked as deterministic: the planner would encode once more for each use of the ids.
    once = encode_batch.asNondeterministic()

    def encode(text: Column | str) -> Column:
        return once(text)

    def decode(ids: Column | str) -> Column:
        return decode_batch(ids)

    return encode, decode
