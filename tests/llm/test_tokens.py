"""Tokens against the public library that reads the same vocabulary file, on made-up texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from dropwatch.llm import lexicon
from dropwatch.llm.tokens import decode, default_vocabulary, encode


def test_tokens_and_texts_match_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [
        "", None, "<|endoftext|>", "a <|endoftext|><|endoftext|> b  ", "\x1c\x1d a\x85b c ​ x﻿", "  \n\n  a\t\tb", "½ ² ५ 日本語 𝒳 é ß",
        "x" * 5000 + " " * 3000, "it's we'LL don't 'S", "a\x00b", "🙂👩‍👩‍👧 \U000e0001 z", "the same words " * 50,
    ]
    texts += [f"{chr(c)} {chr(c)}a{chr(c) * 2}" for c in range(0, 0x30000, 211) if not 0xD800 <= c < 0xE000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, token_ids long")
    vocabulary = default_vocabulary()
    encoded = encode(docs, vocabulary)
    assert encoded.columns == ["text", "token_ids", "_token_ids"]
    for row in decode(encoded, vocabulary, "_token_ids").collect():
        want = library.encode(texts[row.token_ids] or "", add_special_tokens=False).ids
        assert row._token_ids == want
        assert row.decoded_text == library.decode(want, skip_special_tokens=False) == (texts[row.token_ids] or "")
    assert encode(docs.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("n", [0, 1, 3000])
def test_lexicon_gives_back_its_words(tmp_path, n):
    rng = random.Random(n)
    words = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 9))).encode() for _ in range(n)})
    entries = [(w, [i] * (i % 3 + 1)) for i, w in enumerate(words)]
    built = lexicon.build(entries)
    (tmp_path / "words").write_bytes(lexicon.pack(built))
    read = lexicon.Lexicon(str(tmp_path / "words"))
    assert [x.tolist() for x in read.look_up(words)] == [ids for _, ids in entries]
    others = [w + b"z" for w in words[:50]] + [b"", b"zz"]
    assert all(x is None for x in read.look_up(others))
    if n > 1000:
        assert len(built["final"]) < len({w[:i] for w in words for i in range(len(w) + 1)})  # suffixes are shared
