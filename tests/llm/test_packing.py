import os
import weakref
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing
from strata.llm.language_id import Identifier
from strata.llm.text import shared
from strata.llm.toxicity import Classifier

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows(spark, odd):
    docs = [(r.doc_id, r.source, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").limit(150).collect()]
    # Made-up texts with unusual white space, marks and the tokenizer's own control strings.
    extra = ["", None, "A b\tc\x1cd\r\n e", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>", "e ́ é İΣ Σ'S don't '\n's", "x" * 5000 + " y"]
    return docs + [(10**6 + i, None if i % 2 else "extra", t) for i, t in enumerate(extra)]


def test_every_token_lies_in_exactly_one_piece(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = packing.pack(df, FILE, length=512).toPandas()
    tokenizer = Tokenizer.from_file(FILE)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, _, t in rows}
    cut, sequences = defaultdict(list), defaultdict(list)
    for p in got.itertuples():
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        assert p.doc_tokens == len(ids[p.doc_id])
        cut[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert cut.keys() == ids.keys()
    for parts, whole in [(cut[i], len(x)) for i, x in ids.items()] + [(s, None) for s in sequences.values()]:
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == whole if whole else ends[-1] <= 512
    assert sum(sum(n for _, n in s) < 512 for s in sequences.values()) == 1


def test_sequences_follow_the_target_mixture():
    packer = packing.Packer(0, 4096, {"a": 3, "b": 1})
    for i in range(400):
        for source in "ab":
            packer.add(i, source, 0, b"\1\0\0\0" * 300, 300)
    share = [sum(p["length"] for p in packer.fill() if p["source"] == "a") for _ in range(20)]
    assert abs(sum(share) / 20 / 4096 - 0.75) < 0.03


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, source string, text string"), FILE).collect() == []


def test_ids_stay_exact_beside_null_ids_and_repeated_rows(spark):
    large = (1 << 60) + 1
    rows = [(large, "a", "one two", "x"), (None, "a", "three", "x"), (7, None, "four", "x"), (7, None, "four", "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, sequence_id string").coalesce(1)
    got = packing.pack(df, FILE).collect()
    assert sorted((str(r.doc_id), r.doc_tokens) for r in got) == [(str(large), 3), ("7", 2), ("7", 2), ("None", 2)]


@pytest.mark.parametrize("score", [Identifier({"en": " the "}).identify, Classifier(np.zeros(0, np.int64), np.zeros(0), 0.0).score])
def test_other_operators_free_the_encoder(score):
    encoder = weakref.ref(shared(packing.Encoder, FILE))
    assert shared(packing.Encoder, FILE) is encoder()
    score("the")
    assert encoder() is None
