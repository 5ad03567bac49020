"""Token alignment against a plain version that encodes whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm import alignment, tokens

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts(sf001, spark):
    rng = random.Random(3)
    real = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").orderBy("doc_id").limit(60).collect()]
    # made up: white space of all kinds, marks, other scripts, special tokens and characters that get lost
    odd = "a b  c \n \t d\n\ne  f　 g <|endoftext|> </s> <0x41> ▁ naïve 東京 👩‍👩‍👧 I'm we'll 3,14 \r\n x= ".split("_")
    pool = ["a", " ", "  ", "\n", "\t", "é", " ", "'s", "12", "the", "!?", "東", "\x1c", " ", "<s>", "ß"]
    mixed = ["".join(rng.choice(pool) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    returns = ["a\rb", "if (x) {\r\n\tf();\r\n}\r\n\r\nend.\r", "\r", " \r\r a \r\n\n b,\r \rc"]  # made up: carriage returns behind letters and marks
    return [None, "", " ", "\n", "▁", *odd, *returns, *real, *mixed, "the the", "the the", "long " * 5000]


def brute_force(texts):
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FIRST))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], SECOND))
    alphabet = alignment.byte_level_alphabet()

    def pieces(text):
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
        return a, b

    rows, holders = [], Counter()
    for text in texts:
        a, b = pieces(text) if text else ([], [])
        whole = f" {text}".encode() if text else b""
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole or not text:
            rows.append(None)
            continue
        groups, links, at_a, at_b, i, j, left, right = [], Counter(), 0, 0, 0, 0, [], []
        while i < len(a) or j < len(b):
            if at_a <= at_b and i < len(a):
                left.append(a[i][0]); at_a += len(a[i][1]); i += 1
            else:
                right.append(b[j][0]); at_b += len(b[j][1]); j += 1
            if at_a == at_b and left and right:
                groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
                links.update((x, y) for x in left for y in right)
                left, right = [], []
        rows.append((len(a), len(b), groups, links))
        holders.update(set(links))
    top = {}
    for (x, _), n in holders.items():
        top[x] = max(top.get(x, 0), n)
    return [
        (0, 0, 0, 0, 0, 0, "") if r is None else (
            r[0], r[1], len(r[2]), r[3].total(), sum(n for p, n in r[3].items() if holders[p] == top[p[0]]),
            sum(n * holders[p] for p, n in r[3].items()), sha256(";".join(r[2]).encode()).hexdigest(),
        ) for r in rows
    ]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_matches_whole_texts(spark, texts, small, monkeypatch):
    if small:  # many runs, of which few are merged at a time
        monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 500)
        monkeypatch.setattr(alignment, "RUNS_AT_ONCE", 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, tokens.vocabulary(FIRST), alignment.piece_model(SECOND)).collect()}
    want = dict(enumerate(brute_force(texts)))
    wrong = {texts[i]: (got[i], want[i]) for i in want if got[i] != want[i]}
    assert not wrong and len(got) == len(texts)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, tokens.vocabulary(FIRST), alignment.piece_model(SECOND)).collect() == []
