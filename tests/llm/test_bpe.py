import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import bpe

ODD_TEXTS = ["", " ", "a", "  two  spaces ", "line\n\n  next\tend \n", "it's we'll", "a" * 3000, "the" * 2000, "!?" * 900,
             "x<|endoftext|> y<|endoftext|>", "über straße, ¿qué?", "日本語 テスト", "a\0b \0", "1234567 3.5%", "é́ 👩‍👩‍👧"]


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_ids_equal_the_tokenizers_library():
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choice("ab eE\n 'sdlñé1!|<>-") for _ in range(draw.randint(0, 120))) for _ in range(800)]
    codec = bpe.BytePairCodec(bpe.read_vocabulary())
    got = codec.encode(texts)
    expected = [e.ids for e in library().encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == expected
    assert [codec.decode(g) for g in got] == texts


def test_verification_agrees_with_exact_merging():
    codec = bpe.BytePairCodec(bpe.read_vocabulary())
    draw = np.random.default_rng(5)
    left, right = draw.integers(0, 50_000, (2, 3000))
    apart = codec.stay_apart(left, right)
    for a, b, ok in zip(left.tolist(), right.tolist(), apart.tolist()):
        own = codec.merge(codec.token_bytes[a]) == [a] and codec.merge(codec.token_bytes[b]) == [b]
        if own:
            assert ok == (codec.merge(codec.token_bytes[a] + codec.token_bytes[b]) == [a, b])


def test_round_trip_keeps_columns_and_reads_null_as_empty(documents):
    docs = documents([(1, None), *enumerate(ODD_TEXTS, 2)]).withColumn("decoded", F.lit("clash"))
    rows = {r["doc_id"]: r for r in bpe.round_trip(docs).withColumn("n", bpe.n_tokens(F.col("token_ids"))).collect()}
    assert rows[1]["n"] == 0 and rows[1]["decoded"] == "" and rows[1]["source"] == "site"
    assert all(rows[k]["decoded"] == text for k, text in enumerate(ODD_TEXTS, 2))
    back = bpe.detokenize(bpe.tokenize(docs), out_col="again").select("doc_id", "again").collect()
    assert all(r["again"] == (rows[r["doc_id"]]["text"] or "") for r in back)
