"""Byte-pair encoding by speculation: longest matches first, exact merges where they fail.

A word is cut greedily into the longest tokens. That cut is what merging would
give exactly if every two neighbouring tokens also come out of merging their
own bytes. All neighbours of a batch are tested at once; words with a failing
pair are merged step by step.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import append_columns
from reelscope.llm.hashing import HashIndex, SpanHasher, mix
from reelscope.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies cut a text into words before merging.
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Words whose tokens a task remembers before it starts over.
REMEMBERED_WORDS = 150_000
NO_LIMIT = np.iinfo(np.int64).max


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class BpeVocabulary:
    """Tokens, the merges that make them, and special strings that are cut out of texts first."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]
    _known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> BpeVocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, code = content["model"]["vocab"], _byte_of_character()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for text, i in ids.items():
            tokens[i] = bytes(code[c] for c in text)
        for text, i in special.items():
            tokens[i] = text.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)

    def __getstate__(self):
        return self.tokens, self.merges, self.special

    def __setstate__(self, state):
        self.__init__(*state)

    def __post_init__(self):
        left, right, made = np.array(self.merges, np.int64).reshape(-1, 3).T
        self._pairs = HashIndex(mix((left << 32 | right).astype(np.uint64)))
        self._made_at = np.full(len(self.tokens), -1, np.int64)
        self._made_at[made[::-1]] = np.arange(len(made))[::-1]
        self._left, self._right, self._made = left, right, made
        whole = self._compatible(left, right, np.arange(len(made)))
        reachable = self._made_at < 0
        for rank, (a, b, token) in enumerate(self.merges):
            reachable[token] |= whole[rank] and self._made_at[token] == rank and reachable[a] and reachable[b]
        for token in self.special.values():
            reachable[token] = False
        usable = [i for i in np.flatnonzero(reachable).tolist() if self.tokens[i]]
        self._byte_ids = np.zeros(256, np.int32)
        for i in usable:
            if len(self.tokens[i]) == 1:
                self._byte_ids[self.tokens[i][0]] = i
        data, starts, ends = _joined([self.tokens[i] for i in usable])
        self._spans, self._span_ids = HashIndex(SpanHasher(data)(starts, ends)), np.array(usable, np.int32)
        self._longest = max(map(len, self.tokens))
        self._bytes, self._starts, stops = _joined(self.tokens)
        self._lengths = stops - self._starts
        self._special = regex.compile("|".join(regex.escape(x) for x in sorted(self.special, key=len, reverse=True))) if self.special else None

    def _compatible(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int = NO_LIMIT) -> np.ndarray:
        """Whether merging the bytes of each two tokens gives these two tokens.

        Walks back in time: undo the latest merge of the pieces that touch the
        border, and see whether those pieces would rather have merged with
        each other. On equal rank the merge further left goes first.
        """
        good = np.ones(len(left), bool)
        at, x, y = np.arange(len(left)), left.astype(np.int64), right.astype(np.int64)
        limit = np.broadcast_to(np.asarray(limit, np.int64), len(left))
        while len(at):
            across = self._pairs.find(mix((x << 32 | y).astype(np.uint64)))
            bad = (across >= 0) & (across < limit)
            good[at[bad]] = False
            rx, ry = self._made_at[x], self._made_at[y]
            go = ~bad & ((rx >= 0) | (ry >= 0))
            at, x, y, rx, ry = at[go], x[go], y[go], rx[go], ry[go]
            undo_x = rx > ry
            limit = np.where(undo_x, rx, ry + 1)
            x, y = np.where(undo_x, self._right[rx], x), np.where(undo_x, y, self._left[ry])
        return good

    def _merged(self, words: list[bytes]) -> list[bytes]:
        """Merge the bytes of words step by step: in each word the lowest rank first, leftmost on ties."""
        data, starts, ends = _joined(words)
        ids, owner, done = self._byte_ids[data].astype(np.int64), np.repeat(np.arange(len(words)), ends - starts), [b""] * len(words)
        while len(ids):
            firsts = np.flatnonzero(np.diff(owner, prepend=-1))
            rank = np.full(len(ids), NO_LIMIT)
            found = self._pairs.find(mix((ids[:-1] << 32 | ids[1:]).astype(np.uint64))).astype(np.int64)
            rank[:-1] = np.where((found >= 0) & (owner[1:] == owner[:-1]), found, NO_LIMIT)
            sizes = np.diff(firsts, append=len(ids))
            least = np.repeat(np.minimum.reduceat(rank, firsts), sizes)
            whole = least[firsts] == NO_LIMIT
            coded = ids.astype(np.int32).tobytes()
            for word, at, n in zip(owner[firsts[whole]].tolist(), firsts[whole].tolist(), sizes[whole].tolist()):
                done[word] = coded[4 * at : 4 * (at + n)]
            merge = (rank == least) & (least < NO_LIMIT)
            place = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(merge & ~np.concatenate([[False], merge[:-1]]), place, 0))
            merge &= (place - run) % 2 == 0  # of overlapping equal pairs, every second one
            ids[merge] = self._made[rank[merge]]
            stays = least < NO_LIMIT
            stays[1:] &= ~merge[:-1]
            ids, owner = ids[stays], owner[stays]
        return done

    def _learn(self, new: list[str]) -> None:
        """Encode words that were not met before, all at once."""
        words = [w.encode() for w in new]
        data, starts, ends = _joined(words)
        hasher, stop = SpanHasher(data), np.repeat(ends, ends - starts)
        token, length = self._byte_ids[data], np.ones(len(data), np.int64)
        at = np.arange(len(data))
        for n in range(2, self._longest + 1):
            at = at[at + n <= stop[at]]
            if not len(at):
                break
            found = self._spans.find(hasher(at, at + n))
            hit = at[found >= 0]
            token[hit], length[hit] = self._span_ids[found[found >= 0]], n
        word, place, cut = np.arange(len(words)), starts.copy(), []
        while len(word):
            cut.append((word, token[place]))
            place = place + length[place]
            word, place = word[place < ends[word]], place[place < ends[word]]
        owner, ids = (np.concatenate(x) for x in zip(*cut))
        order = np.argsort(owner, kind="stable")
        owner, ids = owner[order], ids[order]
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(ids[inner].astype(np.int64) << 32 | ids[inner + 1], return_inverse=True)
        good = self._compatible(pairs >> 32, pairs & 0xFFFFFFFF)[place]
        failed = np.unique(owner[inner[~good]]).tolist()
        firsts = np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        coded = ids.astype(np.int32).tobytes()
        for i, text in enumerate(new):
            self._known[text] = coded[4 * firsts[i] : 4 * firsts[i + 1]]
        for i, merged in zip(failed, self._merged([words[i] for i in failed]) if failed else ()):
            self._known[new[i]] = merged

    def _split(self, text: str) -> list[str]:
        """The words of a text; special strings stand as words of their own."""
        if self._special is None or not self._special.search(text):
            return WORD_PATTERN.findall(text)
        out, at = [], 0
        for found in self._special.finditer(text):
            out += [*WORD_PATTERN.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return out + WORD_PATTERN.findall(text[at:])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text, with special strings recognised."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        for text, i in self.special.items():
            self._known[text] = np.array([i], np.int32).tobytes()
        split = [self._split(t) for t in texts.to_pylist()]
        new = list(set().union(*split) - self._known.keys())
        if new:
            self._learn(new)
        coded = [b"".join(map(self._known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, coded)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts behind token ids; bytes that are not UTF-8 become U+FFFD."""
        tokens = ids.flatten().to_numpy(zero_copy_only=False)
        lengths = self._lengths[tokens]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.arange(ends[-1]) + np.repeat(self._starts[tokens] - ends[:-1], lengths)
        data = self._bytes[source].tobytes()
        bounds = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    return np.frombuffer(b"".join(parts), np.uint8), ends - [len(p) for p in parts], ends


def encode_texts(docs: DataFrame, vocabulary: BpeVocabulary, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``ids`` (array of int), and with ``decoded`` also the text read back from them.

    NULL and empty texts have no tokens. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(texts: pa.Array) -> list:
        ids = shared.value.encode(texts)
        return [ids, pa.array(shared.value.decode(ids), pa.string())] if decoded else [ids]

    return append_columns(docs, "ids array<int>" + ", decoded string" * decoded, run, text)


def decode_ids(tokens: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Add ``decoded``, the text behind column ``ids``; NULL ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decoded(ids):
        import pandas as pd

        lists = pa.array([[] if x is None else x for x in ids], pa.list_(pa.int32()))
        return pd.Series(shared.value.decode(lists), dtype=object)

    return tokens.withColumn("decoded", decoded("ids"))


def with_token_digests(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    coded = encode_texts(docs.select("doc_id", "text"), vocabulary, decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_vocabulary() -> BpeVocabulary:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return BpeVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    return with_token_digests(read_table(spark, data_dir, "documents"), default_vocabulary())
