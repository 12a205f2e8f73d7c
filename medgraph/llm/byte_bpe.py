"""Byte-level BPE encoding and decoding with a vectorised splitter.

Texts are cut into pieces without regular expressions. Every code point gets a
class (letter, number, white space, other, start of a contraction); a small
automaton over these classes knows where pieces begin. Its transitions are
functions on the set of states, and composing functions is associative, so the
states of a whole batch come from one blocked prefix scan in numpy. Each new
piece is merged by rank once; later ones come from a bounded cache.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medgraph.llm.common import free_name, read_documents

RANK_FILE = "byte_bpe_50k.tiktoken"
CACHE_PIECES = 400_000
CHUNK = 1 << 18

# Classes of code points. LAST is white space before something visible: a blank
# there joins the next piece. Q2 and Q3 start a contraction of 2 or 3 characters.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_SPACE, Q2, Q3, END = range(9)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# States: what the piece that is being read consists of.
(FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_BLANK, IN_SPACE, ONE_LEFT, TWO_LEFT) = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, by (class, state)."""
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, Q2: IN_OTHER, Q3: IN_OTHER,
           SPACE: IN_SPACE}
    step = np.zeros((9, 8), np.uint8)
    begins = np.ones((9, 8), bool)
    for kind, state in run.items():
        step[kind] = state
        begins[kind, state] = False
        if kind != SPACE:
            begins[kind, AFTER_BLANK] = False
    for kind, left in ((Q2, ONE_LEFT), (Q3, TWO_LEFT)):
        step[kind] = left
        step[kind, [IN_OTHER, AFTER_BLANK]] = IN_OTHER
    step[LAST_BLANK] = AFTER_BLANK
    step[LETTER, TWO_LEFT], step[LETTER, ONE_LEFT] = ONE_LEFT, FRESH
    begins[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    return step, begins


STEP, BEGINS = _automaton()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            table[code] = LETTER
        elif kind == "N":
            table[code] = NUMBER
        elif kind == "Z":
            table[code] = SPACE
    table[[*range(0x09, 0x0E), 0x85]] = SPACE
    return table


def scan_states(kinds: np.ndarray, width: int = 512) -> np.ndarray:
    """The automaton's state before each class of ``kinds``, starting FRESH.

    Cuts the input into rows, composes the transition functions of all rows at
    once column by column, chains the rows' functions, and fills in the states.
    """
    rows = -(-len(kinds) // width)
    grid = np.full(rows * width, END, np.uint8)
    grid[:len(kinds)] = kinds
    columns = np.ascontiguousarray(grid.reshape(rows, width).T)
    flat = STEP.ravel()
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:
        whole = flat[column[:, None] * np.intp(8) + whole]
    state, start = FRESH, np.empty(rows, np.uint8)
    for row, function in enumerate(whole.tolist()):
        start[row] = state
        state = function[state]
    before = np.empty((width, rows), np.uint8)
    for at, column in enumerate(columns):
        before[at] = start
        start = flat[column * np.intp(8) + start]
    return before.T.ravel()[:len(kinds)]


def split_texts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """(joined, starts, owner): the texts joined by one separator each, where each
    piece starts in it, and the number of the text that it belongs to. The end
    of a piece is the next start; separators are pieces of their own, with owner -1."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = _classes()[codes]
    kinds[ends] = END
    visible = (kinds != SPACE) & (kinds != END)
    last = np.flatnonzero((kinds[:-1] == SPACE) & visible[1:])
    quotes = np.flatnonzero(codes == ord("'"))
    kinds[last] = np.where(codes[last] == 0x20, LAST_BLANK, LAST_SPACE)
    for at in quotes.tolist():
        for short in CONTRACTIONS:
            if joined.startswith(short, at):
                kinds[at] = Q2 if len(short) == 2 else Q3
                break
    starts = np.flatnonzero(BEGINS.ravel()[kinds * np.intp(8) + scan_states(kinds)])
    owner = np.searchsorted(ends, starts)
    owner[kinds[starts] == END] = -1
    return joined, starts, owner


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: joins the neighbouring parts of lowest rank, leftmost
    first, until no pair is in the vocabulary."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    parts = [piece[i:i + 1] for i in range(len(piece))]
    return _merge_short(parts, ranks) if len(parts) < 48 else _merge_long(parts, ranks)


def _merge_short(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """Looks for the lowest pair anew each time, which is fastest for words."""
    none, get = len(ranks), ranks.get
    pairs = [get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < none:
        at = pairs.index(lowest)
        parts[at] += parts.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = get(parts[at] + parts[at + 1], none)
        if at:
            pairs[at - 1] = get(parts[at - 1] + parts[at], none)
    return [ranks[part] for part in parts]


def _merge_long(parts: list[bytes], ranks: dict[bytes, int]) -> list[int]:
    """Keeps the pairs in a heap, so that a piece of any length stays cheap."""
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(ranks[pair], i, pair) for i in range(len(parts) - 1)
            if (pair := parts[i] + parts[i + 1]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, at, pair = heapq.heappop(heap)
        right = after[at]
        if not parts[at] or right >= len(parts) or parts[at] + parts[right] != pair:
            continue
        parts[at], parts[right] = pair, b""
        after[at] = after[right]
        if after[at] < len(parts):
            before[after[at]] = at
            if (new := pair + parts[after[at]]) in ranks:
                heapq.heappush(heap, (ranks[new], at, new))
        if before[at] >= 0 and (new := parts[before[at]] + pair) in ranks:
            heapq.heappush(heap, (ranks[new], before[at], new))
    return [ranks[part] for part in parts if part]


class Encoder:
    """Encodes and decodes texts by the merge ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.cache: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of every text. Works on groups of texts of bounded length."""
        out: list[list[int]] = []
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size > CHUNK:
                out += self._encode(group)
                group, size = [], 0
        return out + (self._encode(group) if group else [])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        joined, starts, owner = split_texts(texts)
        out: list[list[int]] = [[] for _ in texts]
        cache, ranks = self.cache, self.ranks
        bounds, last = starts.tolist(), np.flatnonzero(owner == -1).tolist()
        begin = 0
        for ids, stop in zip(out, last):
            for a, b in zip(bounds[begin:stop], bounds[begin + 1:stop + 1]):
                piece = joined[a:b]
                found = cache.get(piece)
                if found is None:
                    found = merge(piece.encode("utf-8", "replace"), ranks)
                    if len(cache) >= CACHE_PIECES:
                        cache.clear()
                    if b - a < 64:
                        cache[piece] = found
                ids += found
            begin = stop + 1
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(tokenizer_dir: str | None = None, file: str = RANK_FILE) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_ENCODER: list[Encoder] = []


def _on_texts(text: Column | str, ranks: dict[bytes, int], kind: str, build) -> Column:
    """Apply ``build(encoder, texts)`` to batches of texts; a null text counts as
    empty. The vocabulary reaches the executors as a broadcast variable and each
    Python worker keeps one encoder with its cache."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ranks)

    def batch(texts: pa.Array) -> pa.Array:
        if not _ENCODER or _ENCODER[0].ranks is not shared.value:
            _ENCODER[:] = [Encoder(shared.value)]
        return build(_ENCODER[0], [t.as_py() or "" for t in texts])

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(batch, kind)(text)


def encode(text: Column | str, ranks: dict[bytes, int]) -> Column:
    """The token ids of a text column."""
    return _on_texts(text, ranks, "array<int>", lambda encoder, texts: pa.array(
        encoder.encode(texts), pa.list_(pa.int32())))


def round_trip(text: Column | str, ranks: dict[bytes, int]) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256): digests of the ids, written
    in decimal and joined by blanks, and of the bytes that they decode to."""
    def digest(encoder: Encoder, texts: list[str]) -> pa.Array:
        counts, ids_hash, text_hash = [], [], []
        for ids in encoder.encode(texts):
            counts.append(len(ids))
            ids_hash.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
            text_hash.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()),
             pa.array(text_hash, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return _on_texts(text, ranks, "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>",
                     digest)


def document_tokens(spark: SparkSession, tables_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every document."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    return docs.select("doc_id", round_trip("text", read_ranks(tokenizer_dir)).alias("found")).select(
        "doc_id", "found.*")


def add_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents with their token ids in a new column ``token_ids``; the name
    gets a trailing underscore if the documents have it already."""
    return docs.withColumn(free_name(docs, "token_ids"), encode("text", read_ranks(tokenizer_dir)))
