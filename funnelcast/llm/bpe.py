"""Exact byte-level BPE encoding in linear time, and decoding, over whole text columns.

A vocabulary of merges defines one token sequence for every piece of text.
Instead of replaying merges, the encoder takes the longest token at each
position from an Aho-Corasick automaton and steps back whenever a token could
not stand next to the one before it.  Two tokens are compatible when merging
their joined bytes gives back exactly these two; a sequence is the BPE result
when every neighbouring pair is compatible, so checking pairs is enough.
Only the distinct pieces of a column are encoded; their tokens are then laid
out by position, and a bounded table per worker remembers them.

Decoding looks tokens up in one table of joined token bytes with offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from funnelcast.llm.words import BLANKS, slices, span_hashes, text_bytes

#: Pieces of text whose tokens a worker remembers; then it starts anew.
REMEMBERED = 1_000_000
TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Blanks other than the six of ASCII; texts with any are split by the pattern alone.
RARE_BLANK = regex.compile(r"[\s\x1c-\x1f--[ \t\n\v\f\r]]", regex.V1)
_MAY_BE_RARE = np.isin(np.arange(256), [*range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3])


def tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the byte-level one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[str, int]:
    """The printable letter by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Table:
    """Byte strings by number: one joined array and the offset of each."""

    def __init__(self, entries: list[bytes]):
        self.size = np.array([len(x) for x in entries], dtype=np.int64)
        self.start = np.concatenate([[0], np.cumsum(self.size)[:-1]]) if entries else np.zeros(0, np.int64)
        self.data = np.frombuffer(b"".join(entries), dtype=np.uint8)

    def joined(self, ids: np.ndarray, step: int = 1 << 18) -> bytes:
        """The entries of ``ids`` one after the other."""
        out = []
        for a in range(0, len(ids), step):
            part = ids[a : a + step]
            size = self.size[part]
            shift = self.start[part] - (np.cumsum(size) - size)
            out.append(self.data[np.repeat(shift, size) + np.arange(int(size.sum()))].tobytes())
        return b"".join(out)


class Codec:
    """Encoder and decoder of one tokenizer file with byte-level BPE."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters = _byte_letters()
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        size = 1 + max([*vocab.values(), *self.special.values()])
        raw = [b""] * size
        for text, i in vocab.items():
            raw[i] = bytes(letters[c] for c in text)
        for text, i in self.special.items():
            raw[i] = text.encode()
        self.bytes = Table(raw)
        self.decimals = Table([f"{i},".encode() for i in range(size)])
        self._length = [len(x) for x in raw]
        self._finder = ahocorasick.Automaton()
        for i in vocab.values():
            self._finder.add_word(raw[i].decode("latin-1"), i)
        self._finder.make_automaton()
        # How each token was made, and what each pair makes, by the order of merges.
        self._parts: dict[int, tuple[int, int, int]] = {}
        self._made: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[a], vocab[b]
            self._made[pair] = rank
            self._parts.setdefault(vocab[a + b], (rank, *pair))
        self._fits: dict[tuple[int, int], bool] = {}
        self._known: dict[bytes, tuple[int, ...]] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens apart when their bytes stand side by side."""
        found = self._fits.get((left, right))
        if found is None:
            if len(self._fits) >= 2 * REMEMBERED:
                self._fits.clear()
            found = self._fits[left, right] = self._check(left, right)
        return found

    def _check(self, a: int, b: int) -> bool:
        # Undo the later merge of the two again and again: while both sides
        # were as now, no pair across the border may have merged earlier than
        # what was built next on either side.
        limit = len(self._made) + 1
        while True:
            if self._made.get((a, b), limit) < limit:
                return False
            left, right = self._parts.get(a), self._parts.get(b)
            if left is None and right is None:
                return True
            # Of equal ranks (the same token twice) the left one is made first, so the right is undone first.
            if right is None or left is not None and left[0] > right[0]:
                limit, a = left[0], left[2]
            else:
                # A border pair of the same rank would have been merged first, as it lies further left.
                limit, b = right[0] + 1, right[1]

    def _piece(self, text: str) -> list[int]:
        """Tokens of one piece that the split pattern leaves whole."""
        raw = text.encode("utf-8").decode("latin-1")
        starts: list[list[int]] = [[] for _ in raw]
        for end, token in self._finder.iter(raw):
            starts[end + 1 - self._length[token]].append(token)  # short ones first, as their ends come first
        out: list[int] = []
        at, size, length, fits = 0, len(raw), self._length, self._fits.get
        while at < size:
            options = starts[at]
            while options:
                token = options.pop()
                after = at + length[token]
                # Only one valid sequence reaches a position, so one without options left is dead for good.
                if after < size and not starts[after]:
                    continue
                if not out or fits((out[-1], token)) or self.fits(out[-1], token):
                    out.append(token)
                    at = after
                    break
            else:
                at -= length[out.pop()]
        return out

    def pieces(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct pieces of text one after the other, and how many each has."""
        tokens = list(map(self._known.get, texts))
        for i, ids in enumerate(tokens):
            if ids is None:
                text = texts[i]
                tokens[i] = tuple(chain.from_iterable(map(self._piece, SPLIT.findall(text.decode()))))
                if len(text) < 64:
                    if len(self._known) >= REMEMBERED:
                        self._known.clear()
                    self._known[text] = tokens[i]
        return np.fromiter(chain.from_iterable(tokens), np.uint32), np.fromiter(map(len, tokens), np.int64, len(tokens))

    def _whole(self, text: str) -> np.ndarray:
        """Tokens of a text with special tokens or rare blanks."""
        parts, at = [], 0
        for m in self._special.finditer(text) if self._special else ():
            parts += [text[at : m.start()], self.special[m[0]]]
            at = m.end()
        parts.append(text[at:])
        return np.concatenate([[x] if isinstance(x, int) else self.pieces([p.encode() for p in SPLIT.findall(x)])[0] for x in parts]).astype(np.uint32)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a column's texts one after the other, and the ``n + 1`` offsets of its rows.

        Special tokens that a text spells out are encoded as such.  Null and
        empty texts have no tokens.
        """
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        start = self._cuts(data, offsets)
        end = np.append(start[1:], len(data))
        _, first, which = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        tokens, size = self.pieces([raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)])
        place = (np.cumsum(size) - size)[which]
        size = size[which]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = tokens[np.repeat(place - before[:-1], size) + np.arange(before[-1])]
        bounds = before[np.searchsorted(start, offsets)]
        odd = {i: self._whole(raw[offsets[i] : offsets[i + 1]].decode()) for i in self._odd(data, raw, offsets)}
        if odd:
            rows = [odd.get(i, ids[bounds[i] : bounds[i + 1]]) for i in range(len(bounds) - 1)]
            ids, bounds = np.concatenate(rows), np.concatenate([[0], np.cumsum([len(x) for x in rows])])
        return ids, bounds

    def _odd(self, data: np.ndarray, raw: bytes, offsets: np.ndarray) -> set[int]:
        """Rows with a special token or a rare blank."""
        found = set()
        for text in self.special:
            at = raw.find(text.encode())
            while at >= 0:
                found.add(int(np.searchsorted(offsets, at, side="right")) - 1)
                at = raw.find(text.encode(), at + 1)
        rows = np.unique(np.searchsorted(offsets, np.flatnonzero(_MAY_BE_RARE[data]), side="right") - 1)
        return found | {int(i) for i in rows if RARE_BLANK.search(raw[offsets[i] : offsets[i + 1]].decode())}

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where text falls apart whatever stands on either side, so that pieces recur."""
        blank = np.isin(data, np.frombuffer(BLANKS, np.uint8))
        space = data == 32
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = blank[1:] & ~blank[:-1]  # before a run of blanks
        last = space[:-1] & ~blank[1:]  # before the space that a word takes with it
        ends = offsets[1:] - 1
        last[ends[(ends >= 0) & (ends < len(last))]] = False
        cut[:-1] |= last
        cut[2:] |= ~blank[2:] & blank[1:-1] & ~space[1:-1] & ~blank[:-2]  # after a single blank that isn't a space
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(cut)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return self.bytes.joined(ids).decode("utf-8", errors="replace")


class CompiledCodec(Codec):
    """The same tokens from a compiled encoder, for jobs that only need ids.

    For vocabularies whose ids follow the order of their merges.
    """

    def __init__(self, source: str):
        super().__init__(source)
        ranks = {self.bytes.joined(np.array([i])): i for i in range(len(self.bytes.size)) if i not in self.special.values()}
        self._compiled = tiktoken.Encoding("vocabulary", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})

    def pieces(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # A word with its space stands apart from whatever is before it, so all of these can be encoded at once.
        apart = [x[:1] == b" " and x[1:2] not in _BLANK for x in texts]
        ids = self._compiled.encode_to_numpy(b"".join(compress(texts, apart)).decode()).astype(np.uint32)
        ends = np.searchsorted(np.cumsum(self.bytes.size[ids]), np.cumsum([len(x) for x in compress(texts, apart)]), side="right")
        rest = [self._compiled.encode_ordinary(x.decode()) for x, a in zip(texts, apart, strict=True) if not a]
        size = np.zeros(len(texts), dtype=np.int64)
        apart = np.array(apart, dtype=bool)
        size[apart], size[~apart] = np.diff(ends, prepend=0), [len(x) for x in rest]
        tokens = np.empty(int(size.sum()), dtype=np.uint32)
        own = np.repeat(apart, size)
        tokens[own], tokens[~own] = ids, np.fromiter(chain.from_iterable(rest), np.uint32)
        return tokens, size


_BLANK = {b"", *(bytes([b]) for b in BLANKS)}


@lru_cache(maxsize=2)
def codec(source: str, kind: type[Codec] = Codec) -> Codec:
    """The codec of a tokenizer file's text, built once per worker."""
    return kind(source)


def encode_documents(docs: DataFrame, text: str = "text", tokenizer: str | None = None, ids: bool = False) -> DataFrame:
    """Encode and decode every text; other columns stay.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the decoded text) and, if ``ids`` is set,
    ``token_ids``.  Null and empty texts have no tokens and the hashes of the
    empty string.  Columns of ``docs`` with one of these names are replaced.
    Reads each document once and moves nothing between tasks.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    new = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"} | ({"token_ids": "array<int>"} if ids else {})
    kept = [c for c in docs.columns if c not in new]
    texts = docs.select(*[docs[c] for c in kept]) if text in kept else docs
    carried = [c for c in kept if c != text or ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(source.value)
        for batch in slices(batches, text):
            tokens, bounds = bpe.encode(batch.column(batch.schema.get_field_index(text)))
            rows = [tokens[a:b] for a, b in pairwise(bounds)]
            made = [
                pa.array(np.diff(bounds), pa.int64()),
                pa.array([hashlib.sha256(bpe.decimals.joined(x)[:-1]).hexdigest() for x in rows], pa.string()),
                pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in rows], pa.string()),
            ]
            if ids:
                made.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens.astype(np.int32))))
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in carried), *made], names=[*carried, *new])

    schema = ", ".join([*(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in carried), *(f"{c} {k}" for c, k in new.items())])
    return texts.mapInArrow(run, schema)
