import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm.packing import pack
from landfall.llm.tokens import WordEncoder

#: Characters at which the vocabularies' rules for letters, white space and case differ most.
ODD = ["a", "B", "é", "é", "̈", " ", "  ", "\n", "\t", "\x1c", "\x1f", "\x85", "\xa0", "​", "᠎", "'s", "'",
       "12", "!", "Σ", "<|endoftext|>", "　", "漢", "😀", "\x00", "İ", "ß.", " a,", " b. ", "x́"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_lookup_gives_the_library_ids(name):
    encoder, library = WordEncoder(path(name)), Tokenizer.from_file(path(name))
    library.encode_special_tokens = True
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choice(ODD) for _ in range(draw.randrange(14)))
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() \
            == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_join_to_every_document_and_fill_every_sequence(spark):
    draw = random.Random(7)
    texts = [None, "", " "] + [" ".join(draw.choice(["order", "of", "the", "Größe", "12,5"]) for _ in range(draw.randrange(90)))
                               for _ in range(60)] + ["word " * 900]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start long").repartition(5)
    pieces = pack(docs, path("word_bpe_49k.json"), size=64).collect()
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert all(at == sum(n for _, n in places[:k]) for k, (at, _) in enumerate(places))
    assert all(p.offset + p.length <= 64 for p in pieces)


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), path("word_bpe_49k.json")).count() == 0
