"""Memory of finding the keys on which near copies meet."""

import tracemalloc

import pyarrow as pa

from citetree.llm import near_copies


def made_up_texts(n, words=400):
    return [" ".join(f"w{(i * 7919 + j * j) % 100_003}" for j in range(words)) for i in range(n)]


def test_keys_of_one_batch_are_gone_before_the_next():
    texts = made_up_texts(2600)
    batches = [pa.record_batch([pa.array(texts)], names=["text"])] * 2
    tracemalloc.start()
    try:
        for _ in near_copies._keys(iter(batches), 16):
            pass
        assert tracemalloc.get_traced_memory()[1] < 70e6
    finally:
        tracemalloc.stop()


def test_texts_without_words_have_no_keys():
    batch = pa.record_batch([pa.array(["", None, " \t"], type=pa.string())], names=["text"])
    assert sum(b.num_rows for b in near_copies._keys(iter([batch]), 4)) == 0
