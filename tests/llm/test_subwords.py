import hashlib
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from strata.llm import subwords

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=FILE)


def test_ids_and_texts_equal_the_library_on_made_up_texts(library):
    vocabulary, rng = subwords.Vocabulary(FILE), np.random.default_rng(5)
    parts = ["a", "b", "e", "th", "ing", "the", " ", " ", "   ", " " * 20, "\n", "\t", "\0", ".", ",", "é", "\u0301", "ñ", "ß", "1", "23", "_", "__", "'",
             "”", "▁", "漢", "कि", "Ω", "\U0001f600", "<s>", "<0x41>", "\ufeff", "\u2003"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 40))) for _ in range(4000)] + ["a" * 3000, "ab" * 2000, " " * 999, "é " * 5000]
    for text, ids in zip(texts, library.encode(texts)):
        found = np.frombuffer(vocabulary.encode(text), np.int32)
        assert found.tolist() == ids, text
        assert vocabulary.decode(found) == library.decode(ids), text


def test_the_table_alone_finds_the_ids_without_cutting_texts(library):
    vocabulary = subwords.Vocabulary(FILE)
    vocabulary.whole = True
    for text in ("It was the best of times, it was the worst of times.\n\n  (1859)", "antidisestablishmentarianism " * 20):
        assert np.frombuffer(vocabulary.encode(text), np.int32).tolist() == library.encode(text)


def test_columns_on_odd_rows(spark, odd, library):
    texts = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()] + ["", None]
    rows = [(i, t, "other column") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, ids string")
    got = df.select("doc_id", subwords.encode("text", FILE).alias("found")).withColumn("decoded", subwords.decode("found", FILE)).collect()
    assert len(got) == len(rows) + 5
    for r in got:
        ids = library.encode(texts[r.doc_id] or "")
        assert (list(r.found), r.decoded) == (ids, library.decode(ids))
    assert df.limit(0).select(subwords.encode("text", FILE)).collect() == []
    assert spark.range(1).select(subwords.decode(subwords.F.lit(None).cast("array<int>"), FILE)).first()[0] == ""


def test_digests_of_documents(spark, odd, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in subwords.document_tokens(spark, odd).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
