"""Alignment of two tokenizers against a plain loop over the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dropwatch.llm.alignment import ByteTokens, aligned_documents, align, alignment_digests, default_pieces
from dropwatch.llm.tokens import default_vocabulary

ODD = [None, "", " ", "a", "plain words", "naïve café 東京 \U0001f600", "a▁b", "tabs\t\tand\r\nlines\n\n\n", "<|endoftext|> <s> </s>", "x" * 5000, "word " * 3000, "a  b   c", "a\0b", " 　", "<0x41>"]


def _byte_letters():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _expected(texts):
    folder, letters = os.environ["TOKENIZER_DIR"], _byte_letters()
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    a.no_truncation()
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, links = [], Counter()
    for text in texts:
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        pieces = [
            [bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
        ]
        if not text or any(b"".join(x) != b" " + text.encode() for x in pieces):
            rows.append(([], [], [], []))
            continue
        groups, linked, held, place = [], [], ([], []), [0, 0]
        i = j = 0
        while i < len(ids[0]) or j < len(ids[1]):
            side = 0 if place[0] <= place[1] and i < len(ids[0]) else 1
            at = i if side == 0 else j
            held[side].append(ids[side][at])
            place[side] += len(pieces[side][at])
            i, j = (i + 1, j) if side == 0 else (i, j + 1)
            if place[0] == place[1]:
                groups.append("|".join(",".join(map(str, x)) for x in held))
                linked.append((held[0][-1], held[1][-1]))
                held = ([], [])
        links.update(linked)
        rows.append((*ids, groups, linked))
    most = Counter()
    for (_, y), n in links.items():
        most[y] = max(most[y], n)
    return [
        (len(x), len(y), len(groups), len(linked), sum(links[p] == most[p[1]] for p in linked), sum(links[p] for p in linked), hashlib.sha256(";".join(groups).encode()).hexdigest() if x else "")
        for x, y, groups, linked in rows
    ]


def test_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").repartition(3)
    got = alignment_digests(docs, ByteTokens(default_vocabulary()), default_pieces()).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == _expected(ODD)
    empty = alignment_digests(docs.limit(0), ByteTokens(default_vocabulary()), default_pieces())
    assert empty.count() == 0


def test_columns_with_clashing_names_stay(spark):
    docs = spark.createDataFrame([("cats", 7, None)], "text string, ids_a int, cuts_b string")
    row = align(docs, ByteTokens(default_vocabulary()), default_pieces()).first()
    assert row["ids_a"] == 7 and row["cuts_b"] is None and row["_cuts_b"][-1] == len(row["ids_b"])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_stored_documents(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = aligned_documents(spark, folder).collect()
    want = _expected([r["text"] for r in docs])
    assert sorted(map(tuple, got), key=repr) == sorted(((r["doc_id"], *x) for r, x in zip(docs, want, strict=True)), key=repr)
