"""Byte-level BPE encoding of whole texts inside Python workers.

A byte-level BPE splits text before every space that stands between two visible characters, so a
text can be cut there and each piece encoded by itself without changing any id. Pieces are mostly
single words, and words repeat: each worker keeps the encodings it has already made, and sends only
unseen pieces to the tokenizer, many at a time. Texts with other runs of white space are cut at the
safe places only.

Where a file's ids follow the order of its merges, as in the common vocabularies of this kind, unseen
pieces are merged by ``tiktoken`` with the same vocabulary, which gives the same ids in less time.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np

SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_UNSAFE = re.compile(r"\A\s|\s\Z")
BATCH_CHARS = 1 << 18
CACHE_PIECES = 1_000_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _merge_encoder(path: str):
    """A ``tiktoken`` encoder with the vocabulary of a tokenizer file, or None if it would differ."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if spec["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges") or any(before.get(k) != v for k, v in plain.items()):
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"].get(a + b) != 256 + k for k, (a, b) in enumerate(merges)):
        return None
    # Printable bytes stand for themselves; the others are written as characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    added = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
    return tiktoken.Encoding("merges", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class PieceEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    ``keep`` turns the ids of one piece into what is kept of them; the kept values of a text's
    pieces are handed to the caller in order. No begin, end or other special tokens are added;
    strings of special tokens inside a text are read as the library reads them by default.
    """

    def __init__(self, path: str, keep: Callable[[list[int]], object]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merger = _merge_encoder(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keep = keep
        self.known: dict[str, object] = {}
        self.starts: dict[str, object] = {}
        self.edged: set[str] = set()  # known pieces that begin or end with white space

    def _learn(self, pieces: Iterable[str], into: dict[str, object], lead: str) -> None:
        """Encode unseen pieces in batches of about the same number of characters."""
        batch: list[str] = []
        size = 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_CHARS:
                self._encode(batch, into, lead)
                batch, size = [], 0
        if batch:
            self._encode(batch, into, lead)

    def _encode(self, batch: list[str], into: dict[str, object], lead: str) -> None:
        if self.merger:
            together = lead + f"\0{lead}".join(batch)
            special = {p for p in batch if any(a in lead + p for a in self.added)} if any(a in together for a in self.added) else set()
            keep, merge = self.keep, self.merger.encode_ordinary
            into.update([(p, keep(merge(lead + p))) for p in batch if p not in special])
            batch = list(special)
        encoded = self.tokenizer.encode_batch_fast([lead + p for p in batch], add_special_tokens=False)
        into.update(zip(batch, (self.keep(e.ids) for e in encoded)))

    def encode(self, texts: list[str]) -> Iterator[list[object]]:
        """The kept values of each text, in the order of ``texts``."""
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size < 8 * BATCH_CHARS):
                size += len(texts[end])
                end += 1
            yield from self._encode_some(texts[at:end])
            at = end

    def _encode_some(self, texts: list[str]) -> Iterator[list[object]]:
        cut = [t.split(" ") for t in texts]
        pieces = set().union(*(c[1:] for c in cut))
        unseen = pieces.difference(self.known)
        unsafe = {p for p in unseen if not p or _UNSAFE.search(p)} | (self.edged & pieces)
        for i, c in enumerate(cut):
            if not c[0] or _UNSAFE.search(c[0]) or unsafe and not unsafe.isdisjoint(c[1:]):
                cut[i] = SAFE_CUT.split(texts[i])
        if unsafe:
            unseen = set().union(*(c[1:] for c in cut)).difference(self.known)
            self.edged.update(p for p in unseen if _UNSAFE.search(p))
        self._learn(unseen, self.known, " ")
        self._learn({c[0] for c in cut}.difference(self.starts), self.starts, "")
        for c in cut:
            out = [self.starts[c[0]]]
            out.extend(map(self.known.__getitem__, islice(c, 1, None)))
            yield out
        for cache in (self.known, self.starts):
            if len(cache) > CACHE_PIECES:  # the pieces met first are the frequent ones
                kept = dict(islice(cache.items(), CACHE_PIECES // 2))
                cache.clear()
                cache.update(kept)


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@functools.lru_cache(maxsize=4)
def _length_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path, len)


@functools.lru_cache(maxsize=4)
def _id_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path, _as_bytes)


def token_lengths(path: str, texts: list[str]) -> list[int]:
    """Number of tokens of each text."""
    return [sum(values) for values in _length_encoder(path).encode(texts)]


def token_ids(path: str, texts: list[str]) -> Iterator[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers."""
    for values in _id_encoder(path).encode(texts):
        yield b"".join(values)
