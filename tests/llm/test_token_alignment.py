"""Alignment of two vocabularies against a plain comparison of token ends."""

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kurswerk.llm import token_alignment

# made-up texts: a lower block character and a special token's name stand in some of them as plain text
TEXTS = [
    "Hello, world! It's 12,50 € today.",
    "  two  spaces\n\n \ttab  nbsp　 wide  ",
    "Grüße aus Köln é ñ 東京 🙂🙂",
    "a▁b",
    "<|endoftext|> <s> <0x41>",
    "x" * 3000 + " " * 500 + "!?" * 700,
    "",
    None,
    " ",
    "\n",
    "Hello, world! It's 12,50 € today.",
    "abc\u0000def don't Don'T 1234567 ﬁ é",
]


@pytest.fixture(scope="module")
def expected():
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = token_alignment.byte_letters()

    def piece(i):
        text = two.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if two.is_byte(i) else text.replace("▁", " ").encode()

    results, links = [], []
    for text in TEXTS:
        whole = f" {text}".encode() if text else b""
        ids = [one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text)] if text else [[], []]
        tokens = [[bytes(letters[c] for c in one.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]]
        if any(b"".join(t) != whole for t in tokens):
            ids = tokens = [[], []]
        ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in tokens]
        groups, start = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(own, end, strict=True) if start < e <= cut] for own, end in zip(ids, ends, strict=True)])
            start = cut
        linked = Counter((a, b) for left, right in groups for a in left for b in right)
        links.append(linked)
        named = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        results.append([len(ids[0]), len(ids[1]), len(groups), linked.total(), named])
    counts = Counter(pair for linked in links for pair in linked)
    most = {a: max(n for (other, _), n in counts.items() if other == a) for a, _ in counts}
    for result, linked in zip(results, links, strict=True):
        result.append(sum(n for (a, b), n in linked.items() if counts[a, b] == most[a]))
        result.append(sum(n * counts[pair] for pair, n in linked.items()))
    return results


@pytest.mark.parametrize("bound", [1 << 20, 40, 0])
def test_alignment_matches_plain_comparison(spark, expected, bound):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("n_a", F.lit("older"))
    aligned = token_alignment.with_alignment(rows, token_alignment.read_tokenizers()).cache()
    got = token_alignment.with_link_counts(aligned, token_alignment.count_pairs(aligned), bound).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum] == expected[r.doc_id], r.doc_id


def test_no_rows(spark):
    aligned = token_alignment.with_alignment(spark.createDataFrame([], "doc_id long, text string"), token_alignment.read_tokenizers())
    assert token_alignment.with_link_counts(aligned, token_alignment.count_pairs(aligned)).count() == 0
