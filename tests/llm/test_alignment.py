"""Tokenizer alignment against both tokenizers run on whole texts and merged token by token."""

from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetlens.llm import alignment

# made-up texts with blanks, bytes and control strings of every kind; one holds the mark that the second tokenizer uses for a blank
TEXTS = ["Hello big world, don't  stop\n now", "", None, " leading  and trailing ", "naïve café 中文 Größe 12345 x=y", "<|endoftext|> <s> ▁ mark",
         "<|endoftext|> <s> plain", "a" * 3000 + " end", "tab\tand no-break  ogham 's 'll", "Hello big world, don't  stop\n now", "\x00 \x1c x", "é 🙂🙂 ok"]
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


@pytest.fixture(scope="module")
def expected():
    a_path, b_path = alignment.default_paths()
    a, b = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    symbols = alignment.byte_of_symbol()
    aligned = []
    for text in TEXTS:
        left = [(t, bytes(symbols[c] for c in a.id_to_token(t))) for t in (a.encode(f" {text}", add_special_tokens=False).ids if text else [])]
        right = [(t, bytes([int(p[3:5], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode())
                 for t in (b.encode(text) if text else []) for p in [b.id_to_piece(t)]]
        if not b"".join(x for _, x in left) == b"".join(x for _, x in right) == f" {text}".encode():
            left = right = []
        groups, ends = [], [0, 0]
        while left or right:
            if ends[0] == ends[1]:
                groups.append(([], []))
            side = int(ends[0] > ends[1])
            token, data = (left, right)[side].pop(0)
            groups[-1][side].append(token)
            ends[side] += len(data)
            if not (left, right)[1 - side] and ends[0] == ends[1] and (left or right):
                raise AssertionError("sides differ in length")
        aligned.append(groups)
    support = Counter(pair for groups in aligned for pair in {(x, y) for g in groups for x in g[0] for y in g[1]})
    highest = Counter()
    for (x, _), n in support.items():
        highest[x] = max(highest[x], n)
    rows = []
    for groups in aligned:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                     sum(support[l] == highest[l[0]] for l in links), sum(support[l] for l in links),
                     ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
    return rows


@pytest.mark.parametrize("frequent", [1 << 20, 5])
def test_alignment_matches_whole_texts(spark, expected, frequent):
    rows = [(i % 5, t, "x", i) for i, t in enumerate(TEXTS)]  # ids repeat, and two columns have names that the result uses
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n_a long").repartition(3)
    got = alignment.add_support(alignment.align_documents(docs).checkpoint(), frequent).collect()
    assert sorted((r.doc_id, *[r[c] for c in COUNTS]) for r in got) == sorted((i % 5, *e) for i, e in enumerate(expected))


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.add_support(alignment.align_documents(docs).checkpoint()).count() == 0


def test_no_token_reaches_over_a_blank_between_words():
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=alignment.default_paths()[1])
    pieces = map(tokenizer.id_to_piece, range(tokenizer.get_piece_size()))
    assert not [p for p in pieces if "▁" in p.lstrip("▁")]
