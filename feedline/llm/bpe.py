"""Byte-pair encoding of whole texts by proposal and check, and decoding.

For tokenizers whose tokens are made by ranked merges inside words, with a mark on a
word's last token. Greedy longest match proposes a word's tokens. A proposal is
what merging would give exactly if every two neighbouring tokens could stand
side by side, which the merge ranks tell for all pairs at once. Only words with a
pair that fails are merged step by step.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm import ragged
from feedline.llm import words as W
from feedline.sources.executor import once_per_process, ship_by_value

ship_by_value(__name__)

#: Distinct words whose tokens a worker remembers.
REMEMBERED = 2 << 20
_NEVER = np.int64(1) << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for characters
    from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """A tokenizer read from a ``tokenizers`` JSON file with an end-of-word mark."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        mark = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        size = max(*vocab.values(), *self.special.values()) + 1
        self.left = np.zeros(size, np.int64)
        self.right = np.zeros(size, np.int64)
        self.rank = np.full(size, -1, np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], dtype=np.int64).reshape(-1, 3)
        made = pairs[:, 2]
        self.left[made], self.right[made], self.rank[made] = pairs[:, 0], pairs[:, 1], np.arange(len(pairs))
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.pair_order = np.argsort(keys)
        self.pair_keys, self.pair_made = keys[self.pair_order], made[self.pair_order]
        byte = {c: bytes([b]) for b, c in enumerate(letters)}
        self.inner: dict[bytes, int] = {}
        self.last: dict[bytes, int] = {}
        for token, number in vocab.items():
            if token in self.special:
                continue
            whole = token.endswith(mark)
            (self.last if whole else self.inner)[b"".join(byte[c] for c in (token[: -len(mark)] if whole else token))] = number
        self.longest = max(map(len, [*self.inner, *self.last]))
        self.byte_inner = np.array([self.inner[bytes([b])] for b in range(256)])
        self.byte_last = np.array([self.last[bytes([b])] for b in range(256)])
        names = [""] * size
        for token, number in {**vocab, **self.special}.items():
            names[number] = token
        names = [x.encode() + b" " for x in names]
        self.name_length = np.array([len(x) for x in names])
        self.name_start = np.cumsum(self.name_length) - self.name_length
        self.name_bytes = np.frombuffer(b"".join(names), dtype=np.uint8)
        self.store = ragged.Store(REMEMBERED)

    def merge_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens; a huge number if there is none."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_order[at], _NEVER)

    def stand_together(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of tokens a and b, side by side, leaves exactly a and b.

        Merges are undone from the last one back. The pieces at the seam must never
        have had a merge that would have come before the one that used up either of them.
        A tie goes to the pair further left.
        """
        key = a << 32 | b
        distinct, back = np.unique(key, return_inverse=True)
        a, b = distinct >> 32, distinct & 0xFFFFFFFF
        a_gone, b_gone = np.full(len(a), _NEVER - 1), np.full(len(a), _NEVER - 1)
        good = np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            seam = self.merge_ranks(x, y)
            wrong = (seam < a_gone[live]) & (seam <= b_gone[live])
            good[live[wrong]] = False
            rx, ry = self.rank[x], self.rank[y]
            go_left = rx > ry
            further = ~wrong & ((rx >= 0) | (ry >= 0))
            undo = live[further & go_left]
            a_gone[undo] = self.rank[a[undo]]
            a[undo] = self.right[a[undo]]
            undo = live[further & ~go_left]
            b_gone[undo] = self.rank[b[undo]]
            b[undo] = self.left[b[undo]]
            live = live[further]
        return good[back]

    def propose(self, piece: bytes) -> list[int]:
        """Cover a piece from the left with the longest tokens there are."""
        out, at, n = [], 0, len(piece)
        while at < n:
            rest = n - at
            if rest <= self.longest:
                token = self.last.get(piece[at:])
                if token is not None:
                    out.append(token)
                    break
            for size in range(min(self.longest, rest - 1), 0, -1):
                token = self.inner.get(piece[at:at + size])
                if token is not None:
                    out.append(token)
                    at += size
                    break
        return out

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many pieces at once: each round makes every piece's next merge."""
        lengths = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        tokens = self.byte_inner[data]
        last = np.cumsum(lengths) - 1
        tokens[last] = self.byte_last[data[last]]
        of = np.repeat(np.arange(len(pieces)), lengths)
        done_tokens, done_of = [], []
        while len(tokens):
            ranks = np.full(len(tokens), _NEVER)
            ranks[:-1] = np.where(of[1:] == of[:-1], self.merge_ranks(tokens[:-1], tokens[1:]), _NEVER)
            first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(of)))
            open_ = lowest < _NEVER
            done_tokens.append(tokens[~open_])
            done_of.append(of[~open_])
            tokens, of, chosen = tokens[open_], of[open_], (ranks == lowest)[open_]
            # In a run of overlapping pairs every second one merges, from the left.
            at = np.flatnonzero(chosen)
            if not len(at):
                break
            starts = np.concatenate([[True], np.diff(at) > 1])
            run = at[starts][np.cumsum(starts) - 1]
            at = at[(at - run) % 2 == 0]
            key = tokens[at] << 32 | tokens[at + 1]
            tokens[at] = self.pair_made[np.searchsorted(self.pair_keys, key)]
            keep = np.ones(len(tokens), dtype=bool)
            keep[at + 1] = False
            tokens, of = tokens[keep], of[keep]
        tokens, of = np.concatenate(done_tokens), np.concatenate(done_of)
        order = np.argsort(of, kind="stable")
        return tokens[order], np.bincount(of, minlength=len(pieces))

    def _pieces(self, word: str) -> list:
        """A word's pieces as bytes; special tokens as their ids."""
        out = []
        for part in self.special_split.split(word) if "<|" in word else [word]:
            if part in self.special:
                out.append(self.special[part])
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part)
                part = "".join(c.lower() for c in part)
            else:
                part = part.lower()
            if part.isalpha():
                out.append(part.encode())
            else:
                out += [x.encode() for x in self.split.findall(part)]
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct words, end to end, and how many each has."""
        pieces, of, tokens, sizes = [], [], [], []
        for i, word in enumerate(words):
            for piece in self._pieces(word):
                found = [piece] if isinstance(piece, int) else self.propose(piece)
                pieces.append(piece)
                of.append(i)
                tokens += found
                sizes.append(len(found))
        tokens, sizes, of = np.array(tokens, np.int64), np.array(sizes, np.int64), np.array(of, np.int64)
        if not len(tokens):
            return tokens, np.zeros(len(words), np.int64)
        piece_of = np.repeat(np.arange(len(sizes)), sizes)
        seam = np.flatnonzero(piece_of[1:] == piece_of[:-1])
        failed = np.unique(piece_of[seam[~self.stand_together(tokens[seam], tokens[seam + 1])]])
        if len(failed):
            merged, lengths = self.merge([pieces[i] for i in failed])
            start = np.cumsum(sizes) - sizes
            start[failed] = len(tokens) + np.cumsum(lengths) - lengths
            sizes[failed] = lengths
            tokens = ragged.take(np.concatenate([tokens, merged]), start, sizes)
        return tokens, np.bincount(of, weights=sizes, minlength=len(words)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of whole texts, end to end, and where each text's begin."""
        words = W.find_words(texts)

        def make(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            data = words.data.tobytes()
            return self.encode_words([data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)])

        tokens, sizes = self.store.lookup(words.hashes(), make)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return tokens, ends[words.first]

    def decode(self, tokens: np.ndarray, first: np.ndarray) -> list[bytes]:
        """Each text's tokens by name, joined by spaces, in UTF-8."""
        sizes = self.name_length[tokens]
        data = ragged.take(self.name_bytes, self.name_start[tokens], sizes).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[first].tolist()
        return [data[a:max(b - 1, a)] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _tokenizer(definition) -> WordBpe:
    """The tokenizer of this worker process, made on first use."""
    return once_per_process("word tokenizer", definition.id, lambda: WordBpe(definition.value))


class Definition:
    """A tokenizer definition sent to the executors once."""

    def __init__(self, spark, text: str):
        self.id = hash(text)
        self.sent = spark.sparkContext.broadcast(text)

    @property
    def value(self) -> str:
        return self.sent.value


def _encode_batches(definition: Definition) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for part in W.slices(batch):
                tokens, first = tokenizer.encode(part.column("text"))
                ids = tokens.astype("<u4").tobytes()
                at = (4 * first).tolist()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(first)),
                    pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)], pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in tokenizer.decode(tokens, first)], pa.string()),
                ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _token_batches(definition: Definition) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for part in W.slices(batch):
                tokens, first = tokenizer.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens.astype(np.int32))),
                    pa.array([x.decode() for x in tokenizer.decode(tokens, first)], pa.string()),
                ], names=["doc_id", "ids", "decoded"])

    return run


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every text and the text they decode to: ``doc_id, ids, decoded``.

    ``definition`` is the content of the tokenizer's JSON file. NULL texts count as empty
    and have no ids.
    """
    return _rows(docs).mapInArrow(_token_batches(Definition(docs.sparkSession, definition)), "doc_id long, ids array<int>, decoded string")


def digest_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """As :func:`encode_texts`, with ids and decoded text given as SHA-256: ``doc_id, n_tokens,
    ids_sha256`` (little-endian unsigned 32-bit ids) and ``decoded_sha256`` (UTF-8)."""
    return _rows(docs).mapInArrow(_encode_batches(Definition(docs.sparkSession, definition)),
                                  "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
