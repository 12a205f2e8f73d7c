import hashlib
import random

import tiktoken

from medgraph.llm import byte_bpe
from tests.llm.rows import odd_documents, written

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference():
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=byte_bpe.read_ranks(),
                             special_tokens={})


def test_ids_equal_the_library():
    rng = random.Random(3)
    parts = ["'", "'s", "'re", "'ll", "s", "t", "ve", " ", "  ", "\n", "\t", "a", "Z", "1", "²", "!",
             "é", "日", " ", "　", "\x1c", "́", "\U0001f600", "\x85", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    texts += ["", "a" * 30_000 + " " * 3000 + "!" * 3000, "don't " * 2000]
    encoder, library = byte_bpe.Encoder(byte_bpe.read_ranks()), reference()
    got = encoder.encode(texts)
    assert got == [library.encode_ordinary(t) for t in texts]
    assert [encoder.decode(ids).decode() for ids in got] == texts


def test_digests_of_documents(spark, scratch):
    docs = odd_documents(spark)
    library = reference()
    got = sorted(tuple(r) for r in byte_bpe.document_tokens(spark, written(docs, scratch)).collect())
    want = []
    for r in docs.collect():
        ids = library.encode_ordinary(r["text"] or "")
        want.append((r["doc_id"], len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((r["text"] or "").encode()).hexdigest()))
    assert got == sorted(want)
    assert byte_bpe.add_tokens(docs.withColumnRenamed("spans", "token_ids")).columns[-1] == "token_ids_"
    assert byte_bpe.add_tokens(docs.limit(0)).count() == 0
