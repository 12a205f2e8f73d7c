import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from medgraph.llm import token_files
from tests.llm.rows import odd_documents, written

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@pytest.mark.parametrize("top", [3, 300, 70_000, 20_000_000])
def test_packing_round_trip(top):
    ids = np.random.default_rng(top).integers(0, top, 100_003).astype(np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        packed = token_files.pack(part)
        assert (token_files.unpack(*packed, len(part)) == part).all()


def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_frequent_words_stay_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_files, "CACHE_WORDS", 40)
    encoder, plain = token_files.WordEncoder(PATH), library()
    for i in range(60):
        text = f"The same words. New{i} w{i}x,, ending{i % 7}!"
        assert encoder.encode(text) == plain(text)
    assert len(encoder.words.numbers) < 60 and b"same" in encoder.words.numbers


def test_ids_equal_the_library():
    rng = random.Random(3)
    parts = ["'", "'s", "re", ".", ",", "ll", " ", "\n", "a", "Z", "1", "²", "!", "é", "日", "$$", "#", "_", "word", "Été", "ÿŐł", "ŉ", "ſ", "ª", "İ", " ", "　",
             "\x1c", "́", "\U0001f600", "\x85", "Σ", "İ", "<|endoftext|>"]
    encoder, plain = token_files.WordEncoder(PATH), library()
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert encoder.encode(text) == plain(text), repr(text)


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    monkeypatch.setattr(token_files, "TOGETHER", 2)
    docs = odd_documents(spark).repartition(3)
    got = [tuple(r) for r in token_files.document_token_files(spark, written(docs, scratch))
           .orderBy("doc_id", "start").collect()]
    plain, start, want = library(), 0, []
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*plain(r["text"] or ""), 2]
        want.append((r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    empty = token_files.document_token_files(spark, written(docs.limit(0), scratch + "/empty"))
    assert empty.count() == 0
