from __future__ import annotations

import os
from collections import Counter

import pytest

from punchcard.llm import queries
from punchcard.llm import token_totals as tt
from punchcard.llm.tokens import Tokenizer
from tests.llm.samples import CLASHING, DOCS, documents


def test_totals_follow_the_changes(spark, tmp_path):
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs, t, table = documents(spark, 80, schema=CLASHING), Tokenizer(ranks_file), str(tmp_path / "totals")
    want = {r.doc_id: (r.source, r.lang, len(t.encoding.encode_ordinary(r.text or ""))) for r in docs.collect()}

    def check():
        sums = Counter()
        for source, lang, n in want.values():
            sums[source, lang] += n + 1_000_000
        got = {(r.source, r.lang): r.tokens + 1_000_000 * r.documents for r in tt.totals(spark, table).collect()}
        assert got == dict(sums)
    counts = tt.count_tokens(docs, ranks_file).cache()
    tt.commit(table, "1", tt.inserted(counts, "v1"))
    tt.commit(table, "1", tt.inserted(counts, "v1"))
    check()
    gone = counts.where("doc_id % 5 = 0 or source = 'é'")
    for _ in range(2):
        tt.commit(table, "2", tt.deleted(gone, "v1"))
    for r in gone.collect():
        del want[r.doc_id]
    check()
    longer = counts.where("doc_id % 5 = 1 and source = 'a'").selectExpr("*", "n_tokens + 7 as more")
    tt.commit(table, "3", tt.revised(longer, "v1", "n_tokens", "more"))
    for r in longer.collect():
        want[r.doc_id] = (*want[r.doc_id][:2], r.more)
    check()
    tt.commit(table, "4", tt.inserted(counts.limit(0), "v1"))
    check()
    with pytest.raises(ValueError):
        tt.commit(table, "../x", tt.inserted(counts, "v1"))


def test_exact_counts_of_rows_with_missing_and_shared_ids(spark, tmp_path):
    t = Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = [(None, "one two three"), (None, "a longer text of seven words"), (5, "five"), (5, "another text under the same id"), (6, "five"), (None, "five"), (7, None)]
    spark.createDataFrame([(i, x, "en", "a", 0) for i, x in texts], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    (got,) = queries.token_counts(spark, str(tmp_path)).collect()
    kept = {x for _, x in texts}
    assert (got.documents, got.tokens) == (len(kept), sum(len(t.encoding.encode_ordinary(x or "")) for x in kept))
