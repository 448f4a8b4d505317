import os
import random

import numpy as np

from landfall.llm.byte_bpe import decode_ids, encode_texts, encoding, safe_parts


def test_ids_and_bytes_match_the_library(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [None, "", " ", "it's 12 o'clock", "<|endoftext|>", "naïve 漢字 😀\x00", "word, " * 60_000, "a" * 250_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding(ranks).encode_ordinary(texts[r.id] or "")
        assert bytes(r.content) == (texts[r.id] or "").encode()


def test_parts_encode_as_the_whole():
    encode = encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
    draw = random.Random(1)
    for _ in range(2000):
        text = "".join(draw.choice(["a", "é", " ", "  ", "\n", "\xa0", "'s", "'", "1", ".", "!", "\x1c", "漢"])
                       for _ in range(draw.randrange(40)))
        assert [i for part in safe_parts(text, 3) for i in encode(part)] == encode(text), repr(text)
