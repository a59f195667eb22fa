"""Encoding and decoding against the tokenizers library with the same vocabulary."""

import os
import random

import pytest
from tokenizers import Tokenizer

from aidlake.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = [*"aaabbccdeeeinnostthr'sdvlm0123 \t\n.,!?<|>/w", "é", "É", "Σ", "ς", "İ", "ß", "é", "́", "\x1c", "\x85", "\xa0", "​",
         "中", "😀", "ﬁ", "½", "٣", "가", "﻿", "\x00", "<|endoftext|>", "<|startoftext|>", "the", "ing", "</w>"]


def _texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(3000)]
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    return [*mixed, *words, "", " \n ", "a" * 20_000, "ab" * 10_000, "thethe" * 5_000, "the same", "the same", None]


def test_equals_the_library(spark):
    texts = _texts()
    rows = [(i if i % 100 else None, t, "x", 5) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, tokens string, vocabulary int")
    model = bpe.Vocabulary.read(PATH)
    got = [tuple(r) for r in bpe.decode(bpe.encode(df, model), model).collect()]
    library = Tokenizer.from_file(PATH)
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    want = [(r[0], i, library.decode(i, skip_special_tokens=False)) for r, i in zip(rows, ids, strict=True)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_border_check_agrees_with_merging():
    encoder = bpe.Encoder(bpe.Vocabulary.read(PATH))
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 12))) for _ in range(4000)]
    encoder.learn(words)
    assert all(encoder.words[w] == encoder.merge(w) for w in words)
    long = "".join(rng.choice("aeinorst") for _ in range(bpe.LONG + 1))
    heap = encoder.merge(long)
    limit, bpe.LONG = bpe.LONG, 10_000
    try:
        assert encoder.merge(long) == heap
    finally:
        bpe.LONG = limit


def test_odd_token_lists(spark):
    model = bpe.Vocabulary.read(PATH)
    df = spark.createDataFrame([(1, None), (2, []), (3, [320, 999_999, -1, None, 320])], "id int, tokens array<int>")
    name = model.tokens[320]
    assert [r.text for r in bpe.decode(df, model).orderBy("id").collect()] == ["", "", f"{name} {name}"]
    assert bpe.encode(spark.createDataFrame([], "id int, text string"), model).count() == 0


def test_unsupported_vocabulary():
    with pytest.raises(ValueError):
        bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_capitals_plain_and_with_marks():
    """Words that differ in case only share their tokens; marks compose with the letters as they were written."""
    encoder, library = bpe.Encoder(bpe.Vocabulary.read(PATH)), Tokenizer.from_file(PATH)
    texts = ["The THE the", "SHOUTED\x1fWords\x7f", "H̱ ẖ THE", "É İ The", "<|ENDOFTEXT|> <|endoftext|>The"]
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts).to_pylist() == want
    plain = bpe.Encoder(encoder.vocabulary)
    plain.encode(texts[:1])
    assert {c for c in plain.chunks if c not in plain.vocabulary.special} == {"the"}
