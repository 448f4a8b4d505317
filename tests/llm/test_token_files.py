import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm import token_files as tf


@pytest.mark.parametrize("size", [0, 1, 2, 4095, 4096, 4097, 30_000])
def test_round_trip(size):
    rng = np.random.default_rng(size)
    for ids in (rng.integers(0, 65_536, size), rng.zipf(1.3, size) % 50_000, np.full(size, 65_535), np.arange(size) % 7):
        assert np.array_equal(tf.expand_ids(tf.compress_ids(ids.astype(np.uint16))), ids)


def test_repeated_ids_take_less_room_and_damage_is_found():
    ids = (np.arange(6_000) % 50 * 997).astype(np.uint16)
    content = tf.compress_ids(ids)
    assert len(content) < 0.1 * 2 * len(ids)
    found = 0
    for at in range(0, len(content), len(content) // 12):
        try:  # a few bits at a block's end tell nothing
            assert np.array_equal(tf.expand_ids(content[:at] + bytes([content[at] ^ 0x55]) + content[at + 1:]), ids)
        except tf.BadBlock:
            found += 1
    assert found > 8
    with pytest.raises(tf.BadBlock):
        tf.expand_ids(content[:-3])


def test_ids_that_nothing_predicts_take_the_room_of_their_frequency():
    ids = (np.random.default_rng(3).integers(0, 256, 100_000) * 257).astype(np.uint16)
    assert len(tf.compress_ids(ids)) < 1.15 * len(ids)  # one of 256 ids is worth a byte


def test_files_hold_all_documents_in_order(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tf, "SEGMENT", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(1)
    texts = [None, "", "!!!", "<|endoftext|>"] + [" ".join(draw.choice(["of", "the", "Größe", "12"]) for _ in range(draw.randrange(200))) for _ in range(60)]
    ids = draw.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, start int").repartition(4)
    tf.write_tokens(docs, str(tmp_path / "tokens"), path)
    rows = sorted(tf.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    start = 0
    for row, (doc, text) in zip(rows, sorted(zip(ids, texts)), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc, start, expected)
        start += len(expected)
    tf.write_tokens(docs.limit(0), str(tmp_path / "none"), path)
    assert tf.read_tokens(spark, str(tmp_path / "none")).count() == 0
