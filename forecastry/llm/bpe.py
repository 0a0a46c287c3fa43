"""Byte-pair encoding and decoding with public vocabulary files.

Texts are cut at white space, and every chunk of text is encoded once per
task.  New chunks are merged together: a **pair occurrence index** maps each
mergeable pair, by its rank, to all positions where it stands; the lowest
active rank is applied to all its positions at once, and only the lists of the
neighbouring pairs are updated.  Since a merge can only create pairs of later
ranks, this gives what encoding word by word gives.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

#: White space by the Unicode property, as the vocabulary files' patterns use it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: The byte-level split that vocabulary files with ``use_regex`` imply.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Control characters that Python takes for white space and the patterns don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: White space of which a space is neither the first nor the last character.
WIDE_SPACE = re.compile(f"[{SPACE}] (?:[{SPACE}]|$)")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class PairMerger:
    """Merges many words at once through an index from pairs to positions."""

    def __init__(self, merges: list[tuple[int, int, int]], n_ids: int):
        self.n_ids = n_ids
        keys = np.array([a * n_ids + b for a, b, _ in merges] or [-1], dtype=np.int64)
        self.left, self.right, self.made = (np.array([m[i] for m in merges], dtype=np.int32) for i in range(3))
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where the pair is never merged or a side is missing."""
        key = a.astype(np.int64) * self.n_ids + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.order[at], -1)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge ``symbols`` in place (words end with -1); consumed places become -2."""
        n = len(symbols)
        after = np.arange(1, n + 1, dtype=np.int32)
        before = np.arange(-1, n - 1, dtype=np.int32)
        lists: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(places: np.ndarray, ranks: np.ndarray) -> None:
            known = ranks >= 0
            places, ranks = places[known], ranks[known]
            if not len(places):
                return
            if len(places) > 1:
                order = np.argsort(ranks, kind="stable")
                places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            firsts = ranks[cuts[:-1]].tolist()
            for k, rank in enumerate(firsts):
                if rank not in lists:
                    lists[rank] = []
                    heapq.heappush(active, rank)
                lists[rank].append(places[cuts[k]:cuts[k + 1]])

        start = np.arange(n - 1, dtype=np.int32)
        index(start, self.ranks(symbols[:-1], symbols[1:]))
        while active:
            rank = heapq.heappop(active)
            found = lists.pop(rank)
            a, b, made = int(self.left[rank]), int(self.right[rank]), self.made[rank]
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[symbols[at] == a]
            right = after[at]
            still = symbols[right] == b
            at, right = at[still], right[still]
            if a == b and len(at) > 1:  # in a run, pairs are taken from the left
                keep, last = [], -1
                for i, (p, q) in enumerate(zip(at.tolist(), right.tolist(), strict=True)):
                    if p != last:
                        keep.append(i)
                        last = q
                at, right = at[keep], right[keep]
            if not len(at):
                continue
            symbols[at] = made
            symbols[right] = -2
            nxt = after[right]
            after[at] = nxt
            before[nxt] = at
            prev = before[at]
            prev = prev[prev >= 0]
            left = np.concatenate((prev, at))
            index(left, self.ranks(symbols[left], symbols[after[left]]))
        return symbols


class Encoder:
    """Encodes and decodes with one vocabulary file (its JSON text)."""

    def __init__(self, spec: str, max_cached: int = 1_200_000):
        from tokenizers import Tokenizer

        d = json.loads(spec)
        model, vocab = d["model"], d["model"]["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.added = {t["content"]: t["id"] for t in d["added_tokens"]}
        n = 1 + max([*vocab.values(), *self.added.values()])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merger = PairMerger([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], n)
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int32)
        self.final = np.array([vocab[c + self.suffix] for c in letters], dtype=np.int32)
        self.normalizer = Tokenizer.from_str(spec).normalizer
        steps = d["pre_tokenizer"].get("pretokenizers", [d["pre_tokenizer"]])
        own = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.words = regex.compile((own or [BYTE_LEVEL_SPLIT])[0].replace("\\s", f"[{SPACE}]").replace(f"^[{SPACE}]", f"^{SPACE}").replace("\\S", f"[^{SPACE}]"))
        self.drops_space = bool(own)
        self.chunks = re.compile(f"[^{SPACE}]+" if own else f"[{SPACE}]+(?![^{SPACE}])| ?[^{SPACE}]+|[{SPACE}]")
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.joins = d["decoder"] is not None
        names = {i: t for t, i in vocab.items()}
        to_byte = {c: b for b, c in enumerate(letters)}
        raw = (lambda t: bytes(to_byte[c] for c in t)) if self.joins else str.encode
        self.pieces = [raw(names[i]) if i in names else b"" for i in range(n)]
        for text, i in self.added.items():
            self.pieces[i] = text.encode()
        self.max_cached = max_cached
        self.known: dict[str, bytes] = {}

    def _normal(self, chunks: list[str]) -> list[str]:
        if self.normalizer is None:
            return chunks
        out = [c.lower() if c.isascii() else None for c in chunks]
        rest = [i for i, c in enumerate(out) if c is None]
        if rest:
            joined = self.normalizer.normalize_str(" ".join(chunks[i] for i in rest)).split(" ")
            if len(joined) != len(rest):
                joined = [self.normalizer.normalize_str(chunks[i]) for i in rest]
            for i, c in zip(rest, joined, strict=True):
                out[i] = c
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks not seen before, all together."""
        new = list(chunks - self.known.keys())
        if len(self.known) + len(new) > self.max_cached:
            self.known.clear()
            new = list(chunks)
        if not new:
            return
        # A chunk of letters, with or without a space before it, is one word.
        split = [c if c.isalpha() or c[0] == " " and c[1:].isalpha() else self.words.findall(c)
                 for c in self._normal(new)]
        words = list(dict.fromkeys(chain.from_iterable((w,) if isinstance(w, str) else w for w in split)))
        ids: dict[str, bytes] = {}
        if words:
            flat = np.frombuffer(("\0".join(words) + "\0").encode(), dtype=np.uint8)
            ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)) + 1) - 1
            symbols = self.inner[flat]
            symbols[ends - 1] = self.final[flat[ends - 1]]
            symbols[ends] = -1
            merged = self.merger.merge(symbols)
            kept = merged >= 0
            cuts = (np.cumsum(kept)[ends] * 4).tolist()
            data = merged[kept].astype("<u4").tobytes()
            ids = dict(zip(words, map(data.__getitem__, map(slice, [0, *cuts], cuts)), strict=True))
        self.known.update(zip(new, [ids[w] if isinstance(w, str) else b"".join([ids[x] for x in w]) for w in split],
                              strict=True))

    def cut(self, text: str) -> list[str]:
        """Chunks of ``text`` that encode independently of each other."""
        if self.drops_space:
            return self.chunks.findall(text) if SEPARATORS.search(text) else text.split()
        if not text or text[0] == " " or WIDE_SPACE.search(text):
            return self.chunks.findall(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        Texts are cut twice, which is cheaper than holding all their chunks.
        Millions of strings arise here and no cycles, so the collector rests.
        """
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        new: set[str] = set()
        for text in texts:
            for part in self.parts(text):
                if part not in self.added:
                    new.update(self.cut(part))
        self.learn(new)
        known = self.known.__getitem__
        return [b"".join([np.uint32(self.added[part]).astype("<u4").tobytes() if part in self.added
                          else b"".join(map(known, self.cut(part))) for part in self.parts(text)])
                for text in texts]

    def parts(self, text: str) -> list[str]:
        """``text`` split around special tokens, which stand for themselves."""
        return self.special.split(text) if self.special and "<" in text else [text]

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` stand for; without a decoder, tokens joined by spaces."""
        tokens = map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return (b"" if self.joins else b" ").join(tokens).decode(errors="replace")


@lru_cache(maxsize=1)
def encoder_for(spec: str) -> Encoder:
    """One encoder per Python worker, so that later tasks know its chunks."""
    return Encoder(spec)


def by_size(frames: Iterator[pd.DataFrame], column: str, chars: int = 24_000_000) -> Iterator[pd.DataFrame]:
    """Regroup Arrow batches so that each holds about ``chars`` characters of text."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += int(frame[column].str.len().sum())
        if size >= chars:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def encode(docs: DataFrame, spec: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Rows ``(doc_id, ids)``: every whole text as 32-bit little-endian token ids.

    ``spec`` is the JSON text of a vocabulary file; it goes to the executors as
    a broadcast of a few megabytes whatever the corpus.  A null or empty text
    has no ids.  Repeated rows are encoded each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(frames):
        encoder = encoder_for(shared.value)
        for frame in by_size(frames, "text"):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": encoder.encode_batch(frame["text"].tolist())})

    rows = docs.selectExpr(f"{id_column} as doc_id", f"coalesce({text}, '') as text")
    return rows.mapInPandas(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to the rows of :func:`encode`."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)

    def run(frames):
        encoder = encoder_for(shared.value)
        for frame in frames:
            yield frame.assign(decoded=[encoder.decode(x) for x in frame["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, ids binary, decoded string")


def encoding_report(docs: DataFrame, spec: str) -> DataFrame:
    """Rows ``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of a round through the vocabulary.

    The ids are encoded and decoded within one task, so neither ids nor decoded
    texts are shuffled or stored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(frames):
        encoder = encoder_for(shared.value)
        for frame in by_size(frames, "text"):
            ids = encoder.encode_batch(frame["text"].tolist())
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids]})

    return (docs.selectExpr("doc_id", "coalesce(text, '') as text")
            .mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
