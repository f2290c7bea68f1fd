"""Byte-pair encoding and decoding of documents with a published vocabulary.

Merging a word pair by pair is slow, so the encoder speculates and verifies:

1. Greedy longest match proposes tokens for all new words of a batch at once.
2. A vectorised check tests every pair of neighbouring tokens. A split into
   tokens is what merging would give exactly when each token is what merging
   gives for its own bytes and no two neighbours would have merged across their
   boundary at any earlier point.
3. Only words with a failing pair go through the exact merge procedure.

Words recur, so each Python worker keeps a bounded table of encoded words; the
bound limits memory and never changes a result. Texts of any length are encoded
whole. A null text counts as an empty one and has no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOCABULARY_FILE = "byte_bpe_50k.json"

# How the byte-level vocabulary cuts text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# New words after which a Python worker forgets those that it has not met since the last time.
REMEMBERED_WORDS = 120_000

# Words of up to so many bytes are merged side by side.
LONGEST_SHORT_WORD = 48

NEVER = np.int64(1 << 40)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes texts to token ids and back. ``definition`` is the vocabulary file's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*ids.values(), *self.added.values()]) + 1

        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(alphabet[c] for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()

        # order[t]: when the merge that makes t happens; -1 for single bytes.
        self.order = np.full(size, -1, np.int64)
        self.left = np.arange(size)
        self.right = np.arange(size)
        self.merge_of: dict[tuple[int, int], tuple[int, int]] = {}
        for k, (a, b) in enumerate(merges):
            whole = ids[a + b]
            if self.order[whole] >= 0:
                raise ValueError("two merges make the same token, which the pair check does not support")
            self.order[whole], self.left[whole], self.right[whole] = k, ids[a], ids[b]
            self.merge_of[ids[a], ids[b]] = (k, whole)
        keys = np.array([a * size + b for a, b in self.merge_of], np.int64)
        by_key = np.argsort(keys)
        self.pair_keys = keys[by_key]
        self.pair_order, self.pair_whole = np.array(list(self.merge_of.values()), np.int64)[by_key].T.copy()
        self.size = size

        self.byte_ids = [0] * 256
        for i in ids.values():
            if len(self.token_bytes[i]) == 1:
                self.byte_ids[self.token_bytes[i][0]] = i
        self.matcher = ahocorasick.Automaton()
        own = self._made_from_own_bytes()
        for i in ids.values():
            if own[i]:
                self.matcher.add_word(self.token_bytes[i].decode("latin-1"), i)
        self.matcher.make_automaton()

        self.words = regex.compile(WORD_PATTERN)
        self.before_word = re.compile(r" (?=\S)")
        self.special = regex.compile("|".join(map(regex.escape, self.added))) if self.added else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _made_from_own_bytes(self) -> np.ndarray:
        """True for each token that merging really gives for the token's own bytes."""
        whole = np.flatnonzero(self.order >= 0)
        good = np.ones(self.size, bool)
        good[whole] = self.stay_apart(self.left[whole], self.right[whole], self.order[whole])
        for t in whole[np.argsort(self.order[whole])]:
            good[t] &= good[self.left[t]] and good[self.right[t]]
        return good

    def stay_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """For each pair of neighbours, whether no merge crosses their boundary before ``until``.

        The merges that made the two tokens are undone from the latest to the
        earliest. In each state the two tokens that face each other must not have
        a merge of their own that comes before the merge just undone. Equal
        merges happen from left to right.
        """
        left, right = left.astype(np.int64), right.astype(np.int64)
        limit = np.full(len(left), NEVER) if until is None else until.astype(np.int64)
        apart = np.ones(len(left), bool)
        at = np.arange(len(left))
        while len(at):
            a, b = left[at], right[at]
            crosses = self.pair_merge(a, b)[0] < limit[at]
            apart[at[crosses]] = False
            made_a, made_b = self.order[a], self.order[b]
            undo_a = made_a > made_b
            limit[at] = np.where(undo_a, made_a, made_b + 1)
            left[at] = np.where(undo_a, self.right[a], a)
            right[at] = np.where(undo_a, b, self.left[b])
            at = at[~crosses & (np.maximum(made_a, made_b) >= 0)]
        return apart

    def merge(self, word: bytes) -> list[int]:
        """Exact merging of one word: always the earliest merge, from left to right."""
        ids = [self.byte_ids[b] for b in word]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < n and (found := self.merge_of.get((ids[i], ids[j]))):
                heapq.heappush(waiting, (found[0], i, ids[i], ids[j], found[1]))

        for i in range(n - 1):
            offer(i)
        while waiting:
            _, i, a, b, whole = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = whole, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [t for t in ids if t >= 0]

    def pair_merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """When each pair merges (NEVER if it doesn't) and into which token."""
        key = left * self.size + right
        spot = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[spot] == key, self.pair_order[spot], NEVER), self.pair_whole[spot]

    def merge_many(self, words: list[bytes]) -> list[bytes]:
        """Exact merging of short words side by side, one merge of every word at a time."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        ids = np.array(self.byte_ids)[raw]
        column = np.arange(width)
        when, whole = self.pair_merge(ids[:, :-1], ids[:, 1:])
        when[column[1:] >= lengths[:, None]] = NEVER
        rows, done = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            at = when.argmin(axis=1) if width > 1 else np.zeros(len(rows), int)
            each = np.arange(len(rows))
            more = when[each, at] < NEVER if width > 1 else np.zeros(len(rows), bool)
            for k in np.flatnonzero(~more):
                done[rows[k]] = ids[k, :lengths[k]].astype("<u4").tobytes()
            rows, at, ids, when, whole, lengths = rows[more], at[more], ids[more], when[more], whole[more], lengths[more]
            if not len(rows):
                break
            each = each[:len(rows)]
            token = whole[each, at]
            # Close the gap that the merge leaves, then look up the two pairs around the new token.
            ids[:, :-1] = np.where(column[:-1] > at[:, None], ids[:, 1:], ids[:, :-1])
            ids[each, at] = token
            when[:, :-1] = np.where(column[:-2] > at[:, None], when[:, 1:], when[:, :-1])
            whole[:, :-1] = np.where(column[:-2] > at[:, None], whole[:, 1:], whole[:, :-1])
            when[:, -1] = NEVER
            lengths = lengths - 1
            for first, there in ((at, at + 1 < lengths), (at - 1, at > 0)):
                e, f = each[there], first[there]
                when[e, f], whole[e, f] = self.pair_merge(ids[e, f], ids[e, f + 1])
            last = each[at + 1 >= lengths]
            when[last, np.minimum(at[last], width - 2)] = NEVER
        return done

    def learn_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words: proposed by longest match, verified, merged where that fails."""
        raw = [w.encode().decode("latin-1") for w in words]
        found = np.array(list(self.matcher.iter_long("Ā".join(raw))), np.int64).reshape(-1, 2)
        last, ids = found[:, 0], found[:, 1]
        word_of = np.searchsorted(np.cumsum([len(w) + 1 for w in raw]), last, side="right")
        same = word_of[1:] == word_of[:-1]
        failing = np.zeros(len(words), bool)
        failing[word_of[1:][same][~self.stay_apart(ids[:-1][same], ids[1:][same])]] = True
        cuts = (4 * np.searchsorted(word_of, np.arange(len(words) + 1))).tolist()
        data = ids.astype("<u4").tobytes()
        out = {w: data[a:b] for w, a, b in zip(words, cuts, cuts[1:])}
        short: dict[int, list[str]] = {}
        for k in np.flatnonzero(failing):
            if len(raw[k]) > LONGEST_SHORT_WORD:
                out[words[k]] = np.array(self.merge(words[k].encode()), "<u4").tobytes()
            else:
                short.setdefault(len(raw[k]) // 4, []).append(words[k])
        for group in short.values():
            out.update(zip(group, self.merge_many([w.encode() for w in group])))
        return out

    def learn(self, chunks: list[str]) -> None:
        """Cut new chunks of text into words, encode the distinct words and remember the chunks."""
        cut = [[c] if c[1:].isalpha() and c[0] == " " else self.words.findall(c) for c in chunks]
        ids = self.learn_words(list(set().union(*cut)))
        self.known.update(zip(chunks, (b"".join(map(ids.__getitem__, words)) for words in cut)))

    def pieces(self, text: str) -> list[str]:
        """Chunks that can be encoded one by one: a word never spans the space before a non-space."""
        return self.before_word.sub("\0 ", text).split("\0") if "\0" not in text else self.words.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        parts: list[list[str]] = []
        for text in texts:
            if self.special and self.special.search(text):
                words, at = [], 0
                for m in self.special.finditer(text):
                    words += [*self.pieces(text[at:m.start()]), m[0]]
                    at = m.end()
                parts.append(words + self.pieces(text[at:]))
            else:
                parts.append(self.pieces(text))
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        self.known |= {token: np.array([i], "<u4").tobytes() for token, i in self.added.items()}
        new = set().union(*parts).difference(self.known)
        self.known |= {w: self.older[w] for w in new & self.older.keys()}
        if new := list(new.difference(self.older)):
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]

    def forget(self) -> None:
        """Free the remembered words, which other work of the process has no use for."""
        self.known, self.older = {}, {}

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_codecs: dict[int, BytePairCodec] = {}


def _codec(definition: str) -> BytePairCodec:
    """The worker's codec for a vocabulary; workers serve many tasks and keep it."""
    key = hash(definition)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(definition)
    return _codecs[key]


def _slices(values: pd.Series, size: int = 1_000_000) -> Iterator[list]:
    """Texts or ids in runs of bounded total length, so that a task holds few words and results at once."""
    part, total = [], 0
    for value in values:
        part.append(value)
        total += len(value or "")
        if total >= size:
            yield part
            part, total = [], 0
    if part:
        yield part


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """Text of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def codec_udf(spark: SparkSession, definition: str | None, result: T.DataType, work: Callable):
    """A column function that applies ``work(codec, values)`` to slices of a column and hands on each result at once."""
    shared = spark.sparkContext.broadcast(definition or read_vocabulary())

    def apply(batches):
        codec = _codec(shared.value)
        for values in batches:
            for part in _slices(values):
                yield work(codec, part)
        codec.forget()

    # Spark reads from these hints that the function takes and gives whole batches.
    given = pd.DataFrame if isinstance(result, T.StructType) else pd.Series
    apply.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[given]}
    return F.pandas_udf(apply, result)


def n_tokens(ids: Column) -> Column:
    """Number of tokens in an encoded column."""
    return (F.octet_length(ids) / 4).cast("long")


def encode_batch(codec: BytePairCodec, texts: list[str | None]) -> pd.Series:
    return pd.Series(codec.encode([text or "" for text in texts]), dtype=object)


def decode_batch(codec: BytePairCodec, ids: Iterable[bytes | None]) -> pd.Series:
    return pd.Series([codec.decode(i or b"") for i in ids], dtype=object)


def round_trip_batch(codec: BytePairCodec, texts: list[str | None]) -> pd.DataFrame:
    ids = encode_batch(codec, texts)
    return pd.DataFrame({"token_ids": ids, "decoded": decode_batch(codec, ids)})


def tokenize(docs: DataFrame, text_col: str = "text", out_col: str = "token_ids",
             definition: str | None = None) -> DataFrame:
    """``docs`` with the token ids of a text column (binary, four bytes a token, little-endian).

    A null or empty text gets an empty value. A column that is already called
    ``out_col`` is replaced; all others stay.
    """
    encode = codec_udf(docs.sparkSession, definition, T.BinaryType(), encode_batch)
    return docs.withColumn(out_col, encode(F.col(text_col)))


def detokenize(docs: DataFrame, ids_col: str = "token_ids", out_col: str = "text",
               definition: str | None = None) -> DataFrame:
    """``docs`` with the text of a column of token ids; null ids give an empty text."""
    decode = codec_udf(docs.sparkSession, definition, T.StringType(), decode_batch)
    return docs.withColumn(out_col, decode(F.col(ids_col)))


def round_trip(docs: DataFrame, text_col: str = "text", definition: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` of a text column and ``decoded``, the text made from those ids alone.

    Both come from one pass, so that each task needs a single Python worker.
    """
    both = T.StructType([T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    code = codec_udf(docs.sparkSession, definition, both, round_trip_batch)
    return (docs.withColumn("__code", code(F.col(text_col)))
            .withColumns({"token_ids": F.col("__code.token_ids"), "decoded": F.col("__code.decoded")}).drop("__code"))
