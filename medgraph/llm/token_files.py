"""Token ids in compact files, and back.

Documents are encoded with a tokenizer file, closed with an end id and written
in ascending id order. Each stored block ranks its own ids by frequency and
writes the ranks in one to four bytes; two-bit lengths go to a separate control
stream, four to a byte. That keeps frequent ids in one byte, and reading needs no
loop over ids: numpy looks the lengths of four ids up by control byte and
gathers their bytes at once. Blocks lie in the binary columns of Parquet files, so Spark's
writers, readers and commits apply.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medgraph.llm.common import read_documents
from medgraph.session import fresh_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 20
CACHE_WORDS = 600_000
# Texts that are encoded at once.
TOGETHER = 256

BLOCK_FIELDS = ("part int, block int, doc_ids binary, doc_nulls binary, doc_sizes binary, "
                "ranked binary, control binary, data binary, n_ids long")
# Byte lengths of the four ids of each control byte.
_LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranked, control, data) of an array of uint32 ids: the distinct ids by
    falling frequency, the control stream and the bytes of each id's rank."""
    distinct, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank_of = np.empty(len(order), np.uint32)
    rank_of[order] = np.arange(len(order), dtype=np.uint32)
    ranks = rank_of[place]
    extra = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).astype(np.uint8)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[:len(ids)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    return distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    used = np.arange(4, dtype=np.uint8) < lengths[:, None]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[used] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ranked, "<u4")[ranks.view("<u4").ravel()]


# Behind letters, the tokenizer splits these off. Apostrophes may belong to an ending.
_SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'")


def _byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary: its
    own, or for the others, in order, those from 256."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _one_run(text: str) -> bool:
    """Whether a word stays a single run of letters in lower case."""
    return text.isalpha() and text.lower().isalpha()


class Remembered:
    """The ids of numbered words, all in one array."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def add(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        """``words`` that are new, their ids in a row, and how many each has."""
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def look_up(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered words in a row, and how many each has."""
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        first = self.starts[numbers] - np.cumsum(sizes) + sizes
        return self.ids[np.repeat(first, sizes) + np.arange(sizes.sum())], sizes


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sums of consecutive groups of ``values``, given the size of each group."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return np.diff(totals[np.concatenate([[0], np.cumsum(counts)])])


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    For a tokenizer that ignores case and splits at white space, a text's ids are those
    of its words in order. Signs behind a run of letters are split off as well, as the
    tokenizer does, which leaves fewer words to encode. Batches of texts are put together
    by numpy.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        # Runs of letters need no more splitting, and come in lower case.
        self.letters.normalizer, self.letters.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        vocabulary = self.whole.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.seen, self.parts = Remembered(), np.empty(0, np.int64), self._no_parts()

    @staticmethod
    def _no_parts() -> Remembered:
        parts = Remembered()
        parts.add([b""], np.empty(0), np.zeros(1, np.int64))
        return parts

    def _forget(self) -> None:
        """Keeps the words met most often, half of the memory at most."""
        most = np.partition(self.seen, -CACHE_WORDS // 2)[-CACHE_WORDS // 2]
        kept = np.flatnonzero(self.seen > max(1, most))
        words, names = Remembered(), list(self.words.numbers)
        words.add([names[n] for n in kept.tolist()], *self.words.look_up(kept))
        self.words, self.seen, self.parts = words, self.seen[kept] // 2, self._no_parts()

    def _learn_parts(self, new: list[bytes]) -> None:
        simple, runs, others = {}, {}, {}
        for part in new:
            text = part.decode("utf-8", "replace")
            if part.isalpha():
                simple[part] = text
            elif _one_run(text):
                # Up to here, letters have one small form and no other spelling.
                if max(text) < "\u0130":
                    simple[part] = text.lower().encode().decode("latin-1").translate(_BYTE_LETTERS)
                else:
                    runs[part] = text
            else:
                others[part] = text
        # Runs of letters end in a token that closes a word, so that many can be encoded in
        # one go and told apart afterwards.
        for tokenizer, group in ((self.letters, simple), (self.whole, runs)):
            texts = list(group.values())
            found = tokenizer.encode_batch_fast(
                [" ".join(texts[at:at + 20]) for at in range(0, len(texts), 20)], add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(f.ids for f in found), np.uint32)
            self.parts.add(list(group), ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1))
        found = [f.ids for f in self.whole.encode_batch_fast(list(others.values()), add_special_tokens=False)]
        self.parts.add(list(others), np.fromiter(chain.from_iterable(found), np.uint32),
                       np.fromiter(map(len, found), np.int64, len(found)))

    def _learn(self, words: list[bytes]) -> None:
        parts: list[bytes] = []
        for word in words:
            stem = word.rstrip(_SIGNS)
            if len(stem) < len(word) and (stem.isalpha() or _one_run(stem.decode("utf-8", "replace"))):
                parts += (stem, word[len(stem):])
            else:
                parts += (word, b"")
        self._learn_parts(list(set(parts).difference(self.parts.numbers)))
        ids, sizes = self.parts.look_up(np.fromiter(map(self.parts.numbers.__getitem__, parts), np.int64, len(parts)))
        self.words.add(words, ids, sizes[::2] + sizes[1::2])
        self.seen = np.concatenate([self.seen, np.zeros(len(words), np.int64)])

    def encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if len(self.words.numbers) > CACHE_WORDS:
            self._forget()
        split = [t.encode("utf-8", "replace").lower().split() for t in texts]
        if new := set().union(*split).difference(self.words.numbers):
            self._learn(list(new))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(self.words.numbers.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        self.seen += np.bincount(words, minlength=len(self.seen))
        ids, sizes = self.words.look_up(words)
        return ids, _sums(sizes, counts)

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].tolist()


_ENCODERS: dict[str, WordEncoder] = {}


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, doc_id: str = "doc_id",
                 text: str = "text", end_id: int = END_ID) -> None:
    """Write the token ids of all rows to ``path`` in ascending id order. Null
    texts count as empty and give the end id alone; null ids come first; rows
    that repeat an id are written one after the other."""
    def blocks(batches):
        encoder = _ENCODERS.get(tokenizer_path) or _ENCODERS.setdefault(
            tokenizer_path, WordEncoder(tokenizer_path))
        keys, nulls, sizes, ids, total, block, part = [], [], [], [], 0, 0, None

        def flush():
            flat = np.concatenate(ids)
            row = {"part": part, "block": block, "doc_ids": np.array(keys, "<i8").tobytes(),
                   "doc_nulls": np.array(nulls, np.uint8).tobytes(),
                   "doc_sizes": np.array(sizes, "<i8").tobytes(), "n_ids": len(flat)}
            row |= dict(zip(("ranked", "control", "data"), pack(flat)))
            return pa.RecordBatch.from_arrays(
                [pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        schema = pa.schema([
            ("part", pa.int32()), ("block", pa.int32()),
            *((name, pa.binary()) for name in ("doc_ids", "doc_nulls", "doc_sizes", "ranked",
                                               "control", "data")), ("n_ids", pa.int64())])
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                part = some.column(2)[0].as_py()
                found, counts = encoder.encode_all([t or "" for t in some.column(1).to_pylist()])
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                nulls += [not key.is_valid for key in some.column(0)]
                keys += [key.as_py() or 0 for key in some.column(0)]
                sizes += (counts + 1).tolist()
                total += len(ids[-1])
                if total >= BLOCK_IDS:
                    yield flush()
                    keys, nulls, sizes, ids, total, block = [], [], [], [], 0, block + 1
        if ids:
            yield flush()

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(blocks, BLOCK_FIELDS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files at ``path``: the ids as
    little-endian 32-bit integers, and how many ids all documents before it have."""
    blocks = spark.read.parquet(path)
    # One row per file, then one per block: a few numbers for each million ids.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.coalesce(F.sum("n_ids").over(Window.partitionBy("part").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = (blocks.select("part", "block", "n_ids").withColumn("inside", inside)
              .join(parts.withColumn("before", before), "part")
              .select("part", "block", (F.col("before") + F.col("inside")).alias("first")))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["ranked"], row["control"], row["data"], row["n_ids"]).tobytes()
                sizes = np.frombuffer(row["doc_sizes"], "<i8")
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                nulls = np.frombuffer(row["doc_nulls"], np.uint8).astype(bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=nulls),
                     pa.array(row["first"] + offsets[:-1]),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(offsets[:-1], offsets[1:])],
                              pa.binary())], ["doc_id", "start", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(
        documents, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from
    the token files written for the whole table."""
    path = fresh_dir(spark, "tokens")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_tokens(read_documents(spark, tables_dir, "doc_id", "text"), path,
                 os.path.join(folder, TOKENIZER_FILE))
    return read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
