"""Byte-pair encoding of texts with a given vocabulary, and decoding.

Each distinct word is first cut greedily into the longest tokens. That guess is what merging would
give exactly if no merge reaches across the border of two neighbouring tokens, which is tested for
all borders of all new words of a batch at once. Only words that fail are merged step by step.

A vocabulary is a JSON file of the ``tokenizers`` library: byte-level BPE with word ends, over text
that is composed, lower-cased and split by a pattern. It is read on the driver and sent to the tasks.
Nothing is shuffled.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import as_bytes, slices

NEVER = 1 << 40
# White space in Unicode; no token crosses it.
CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Letters up to which a word is merged by plain search.
LONG = 100
# Characters of words held for reuse in one task.
HELD = 16 << 20


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b) if b in own else chr(next(spare)) for b in range(256)}


@dataclass
class Vocabulary:
    """Tokens by id, the two parts and the rank of the merge that makes each (rank -1: a single byte)."""

    tokens: list[str | None]
    left: np.ndarray
    right: np.ndarray
    rank: np.ndarray
    suffix: str
    pattern: str
    special: dict[str, int]

    @staticmethod
    def read(path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"].get("pretokenizers", [])
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in split] != ["Split", "ByteLevel"] or spec["decoder"]:
            raise ValueError(f"{path}: only lower-casing byte-level vocabularies with word ends are supported")
        ids, special = model["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *special.values()]) + 1
        tokens: list[str | None] = [None] * size
        for text, i in chain(ids.items(), special.items()):
            tokens[i] = text
        left, right, rank = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, -1, np.int64)
        for n, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            i = ids[a + b]
            if rank[i] >= 0:
                raise ValueError(f"{path}: {a + b!r} is made by two merges")
            left[i], right[i], rank[i] = ids[a], ids[b], n
        made = rank >= 0
        if (np.maximum(rank[left], rank[right])[made] >= rank[made]).any():
            raise ValueError(f"{path}: a merge comes before the merges of its parts")
        return Vocabulary(tokens, left, right, rank, model["end_of_word_suffix"], split[0]["pattern"]["Regex"], special)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """(left * size + right of each merge, sorted; its rank)."""
        made = np.flatnonzero(self.rank >= 0)
        keys = self.left[made] * len(self.rank) + self.right[made]
        order = np.argsort(keys)
        return keys[order], self.rank[made][order]

    def crossed(self, a: np.ndarray, b: np.ndarray, parts: bool = False) -> np.ndarray:
        """For tokens side by side: does a merge reach across their border?

        The last merges on both sides of the border are undone, latest first, and each pair of pieces that
        once met there is looked up. Its merge happens if it ranks before those that used up either piece;
        of equal merges the leftmost comes first. With ``parts``, the merge of ``a`` and ``b`` as a whole is allowed.
        """
        keys, ranks = self._pairs
        out, live = np.zeros(len(a), bool), np.arange(len(a))
        end_a, end_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            want = a * len(self.rank) + b
            at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
            met = np.where(keys[at] == want, ranks[at], NEVER)
            hit = (met < end_a) & (met <= end_b) & (not parts)
            parts = False
            out[live[hit]] = True
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_b = rank_b >= rank_a
            go = ~hit & (np.maximum(rank_a, rank_b) >= 0)
            end_a, end_b = np.where(undo_b, end_a, rank_a)[go], np.where(undo_b, rank_b, end_b)[go]
            a, b = np.where(undo_b, a, self.right[a])[go], np.where(undo_b, self.left[b], b)[go]
            live = live[go]
        return out


class Encoder:
    """Texts to token ids; words met before are looked up."""

    def __init__(self, vocabulary: Vocabulary):
        v = self.vocabulary = vocabulary
        made = np.flatnonzero(v.rank >= 0)
        # A token whose own text merges into other tokens is never right.
        broken = set(made[v.crossed(v.left[made], v.right[made], parts=True)].tolist())
        plain = set(v.special.values())
        self.ids = {t: i for i, t in enumerate(v.tokens) if t is not None and i not in plain}
        self.whole = {t: i for t, i in self.ids.items() if i not in broken}
        self.merges = {(int(v.left[i]), int(v.right[i])): int(v.rank[i]) for i in made}
        self.made = dict(zip(v.rank[made].tolist(), made.tolist(), strict=True))
        self.longest = max(map(len, self.whole))
        # Letters of the longest token inside a word, by its first four.
        self.reach: dict[str, int] = defaultdict(int)
        for token in self.whole:
            if len(token) > 3 and not token.endswith(v.suffix):
                self.reach[token[:4]] = max(self.reach[token[:4]], len(token))
        self.letters = byte_letters()
        self.split = regex.compile(v.pattern)
        self.special = re.compile("(" + "|".join(map(re.escape, v.special)) + ")") if v.special else None
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, list[int]] = {}
        # Ids of each chunk as the bytes of 32-bit numbers, which are joined faster than lists.
        self.chunks: dict[str, bytes] = {s: np.int32(i).tobytes() for s, i in self.vocabulary.special.items()}
        self.held = 0

    def guess(self, word: str) -> list[int]:
        """The longest token at each place, from the left; ``word`` is written in byte letters."""
        out, at, suffix = [], 0, self.vocabulary.suffix
        while at < len(word):
            rest = len(word) - at
            last = self.whole.get(word[at:] + suffix) if rest <= self.longest else None
            if last is not None:
                return [*out, last]
            for n in range(min(self.reach.get(word[at:at + 4], 3), rest - 1), 0, -1):
                token = self.whole.get(word[at:at + n])
                if token is not None:
                    out.append(token)
                    at += n
                    break
        return out

    def merge(self, word: str) -> list[int]:
        """Exact merging: always the pair of least rank, the leftmost of equals."""
        ids = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.vocabulary.suffix]]
        if len(ids) > LONG:
            return self._merge_long(ids)
        rank = self.merges.get
        found = [rank(p, NEVER) for p in pairwise(ids)]
        while found and (best := min(found)) < NEVER:
            i = found.index(best)
            ids[i:i + 2] = [self.made[best]]
            del found[i]
            if i:
                found[i - 1] = rank((ids[i - 1], ids[i]), NEVER)
            if i < len(found):
                found[i] = rank((ids[i], ids[i + 1]), NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap, whose time grows little faster than the word."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.merges[p], i, *p) for i, p in enumerate(pairwise(ids)) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j == len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.made[self.merges[a, b]], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(ids) and (pair := (ids[left], ids[right])) in self.merges:
                    heapq.heappush(heap, (self.merges[pair], left, *pair))
        return [i for i in ids if i >= 0]

    def learn(self, chunks: Iterable[str]) -> None:
        """Encode the chunks (text without white space) that are new."""
        new = {}
        for chunk in chunks:
            if chunk in self.chunks or chunk in new:
                continue
            if chunk.isascii() and chunk.isprintable():  # such letters stand for their own bytes
                new[chunk] = self.split.findall(chunk.lower())
            else:
                # Lower-casing goes by single letters: a capital sigma never takes its final form.
                text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
                new[chunk] = [w.encode().decode("latin-1").translate(self.letters) for w in self.split.findall(text)]
        words = list({w for w in chain.from_iterable(new.values()) if w not in self.words})
        guesses = [self.guess(w) for w in words]
        flat = np.fromiter(chain.from_iterable(guesses), np.int64)
        of = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        border = np.flatnonzero(of[1:] == of[:-1])
        wrong = set(of[border[self.vocabulary.crossed(flat[border], flat[border + 1])]].tolist())
        for i, word in enumerate(words):
            self.words[word] = self.merge(word) if i in wrong else guesses[i]
        found = [self.words[w] for w in chain.from_iterable(new.values())]
        ids = np.fromiter(chain.from_iterable(found), np.int32).tobytes()
        ends = np.cumsum([0, *map(len, found)])[np.cumsum([0, *map(len, new.values())])] * 4
        self.chunks.update(zip(new, (ids[a:b] for a, b in pairwise(ends.tolist())), strict=True))
        self.held += 2 * sum(map(len, new))

    def encode(self, texts: list[str]) -> pa.ListArray:
        split = []
        for text in texts:
            if self.special is None or not self.special.search(text):
                # Lower-casing plain letters first leaves fewer words to learn; others may compose differently then.
                split.append(CHUNK.findall(text.lower() if text.isascii() else text))
            else:
                split.append([c for part in self.special.split(text)
                              for c in ([part] if part in self.vocabulary.special else CHUNK.findall(part))])
        if self.held > HELD:
            self._forget()
        self.learn(set(chain.from_iterable(split)))
        found = [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]
        offsets = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _encoded(vocabulary: Vocabulary):
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in stream:
            texts = as_bytes(batch["text"])
            for start, end in slices(texts):
                found = encoder.encode([t.decode() for t in texts[start:end].to_pylist()])
                yield pa.record_batch([batch["id"][start:end], found], names=["id", "tokens"])

    return run


def _decoded(tokens: list[str | None]):
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids that the vocabulary lacks are left out.
        table = pa.array([*tokens, None], pa.string())
        for batch in stream:
            for row in range(0, batch.num_rows, 256):
                ids = batch["tokens"][row:row + 256]
                flat = ids.flatten().to_numpy(zero_copy_only=False)
                known = np.where((flat >= 0) & (flat < len(tokens)), np.nan_to_num(flat), len(tokens)).astype(np.int64)
                names = table.take(pa.array(known))
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
                if names.null_count:
                    keep = np.asarray(names.is_valid())
                    ends, names = np.concatenate([[0], np.cumsum(keep)])[ends], names.drop_null()
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names)
                yield pa.record_batch([batch["id"][row:row + 256], ids, pc.binary_join(lists, " ")], names=["id", "tokens", "text"])

    return run


def encode(texts: DataFrame, vocabulary: Vocabulary, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """(id, tokens) of every row: the ids of its text's tokens, in order.

    A null or empty text has no tokens. Repeated rows and null ids are kept as they are; other columns are not read.
    """
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encoded(vocabulary), f"id {kind}, tokens array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "id", tokens_col: str = "tokens") -> DataFrame:
    """(id, tokens, text) of every row: its tokens as the vocabulary writes them, joined by spaces.

    A null or empty list gives an empty text.
    """
    rows = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).cast("array<int>").alias("tokens"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_decoded(vocabulary.tokens), f"id {kind}, tokens array<int>, text string") \
        .withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text decoded from them."""
    model = Vocabulary.read(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    out = decode(encode(spark.read.parquet(f"{base}/documents.parquet"), model, "doc_id"), model, "doc_id")
    return out.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                      F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
                      F.sha2("text", 256).alias("decoded_sha256"))
