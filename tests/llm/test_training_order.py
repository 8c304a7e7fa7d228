from __future__ import annotations

import os

import numpy as np
import pytest

from punchcard.llm import training_order
from punchcard.llm.tokens import Tokenizer
from punchcard.llm.training_order import read_records, shard_records, slots, write_training_order
from tests.llm.samples import CLASHING, DOCS, documents


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_slots_are_a_permutation(n):
    got = slots(np.arange(n), n, key=5)
    assert sorted(got) == list(range(n))
    assert (slots(got, n, key=5, inverse=True) == np.arange(n)).all()
    assert n < 1000 or (np.mean(got == np.arange(n)) < 0.01 and (got != slots(np.arange(n), n, key=6)).any())


def test_words_encode_as_whole_texts_do(spark, ranks_file):
    t = Tokenizer(ranks_file)
    texts = [r.text for r in documents(spark, 80).collect()] + ["a  b", " a", "a ", "a\n b c", "it's 's x\n\ny z", "a \n b", "x  y z", "né à 12 34.5 (ok)"]
    for text in texts * 2:
        assert np.frombuffer(t.encode(text), np.uint16).tolist() == t.encoding.encode_ordinary(text or ""), text


def test_round_trip(spark, ranks_file, tmp_path):
    docs = documents(spark, schema=CLASHING)
    index, shards = write_training_order(docs, ranks_file, str(tmp_path), length=64, records=50)
    files = {r.shard: r for r in shards.collect()}
    rows = sorted(index.collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows))) and sum(f.records for f in files.values()) == len(rows)
    records = [x for s in sorted(files) for x in read_records(files[s].path, 128)]
    assert list(read_records(files[1].path, 128, start=7)) == records[57:100]
    t = Tokenizer(ranks_file)
    order = slots(np.arange(len(rows)), len(rows), key=1)
    stream = np.concatenate([np.frombuffer(records[s], np.uint16)[:rows[s].n_tokens] for s in order])
    texts = [t.encoding.decode(x.tolist()) for x in np.split(stream, np.nonzero(stream == t.end)[0] + 1)[:-1] for x in [x[:-1]]]
    want = {r.doc_id: r.text or "" for r in docs.collect()}
    assert sorted(texts) == sorted(want.values())
    assert {d for r in rows for d in r.doc_ids} == set(want)
    for r in rows:
        ids = np.frombuffer(records[r.slot], np.uint16)[:r.n_tokens]
        parts = [p for p in np.split(ids, np.nonzero(ids == t.end)[0] + 1) if len(p)]
        assert len(parts) == len(r.doc_ids)  # one part for each document, in order
        assert all(t.encoding.decode(p[p != t.end].tolist(), errors="ignore") in want[d] for p, d in zip(parts, r.doc_ids))
    assert sorted(r.slot for r in shard_records(shards, 64, 50).collect()) == list(range(len(rows)))


def test_empty_table_and_missing_ids(spark, ranks_file):
    index, shards = write_training_order(spark.createDataFrame([], DOCS), ranks_file)
    assert index.count() == 0 and shard_records(shards).count() == 0
    odd = spark.createDataFrame([(None, "a", None, None, 0), (1, None, None, None, 0)], DOCS).coalesce(1)
    assert [r.doc_ids for r in training_order.token_sequences(odd, ranks_file, 8).collect()] == [[None, 1]]
