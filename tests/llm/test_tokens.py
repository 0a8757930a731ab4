"""Encoding against the plain merge rule and a public library, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.test_text_jobs import ODD, words
from tunestack.llm import tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def plain_merges(word, ranks):
    parts = [bytes([b]) for b in word]
    while word not in ranks:
        found = [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            return [ranks[p] for p in parts]
        k = min(found)[1]
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return [ranks[word]]


@pytest.mark.parametrize("long_word", [0, 60])  # with 0, all words go through the query for long ones
def test_words_are_merged_by_rank_and_from_the_left(path, long_word):
    rng = random.Random(8)
    some = ["".join(rng.choices(letters, k=rng.randrange(1, n))) for n in (4, 12, 90) for letters in ("ab", "aeinrst ", "éü漢字x", "  \n-=") for _ in range(60)]
    ranks = tokens.read_ranks(path)
    ids, counts = tokens.word_ids(some, path, long_word)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain_merges(w.encode(), ranks) for w in some]


@pytest.mark.parametrize("block", [7, 2_000_000])
def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, documents, path, monkeypatch, block):
    texts = ODD + [words(k, 30 * k) for k in range(20)] + ["It's  1234 o'clock\r\n\tIsn't it?  ", "<|endoftext|>", "a" * 5000 + "=" * 5000]
    texts.append("".join(map(chr, [*range(0x3100), *range(0x1F300, 0x1F900)])))
    monkeypatch.setattr(tokens, "BLOCK_WORDS", block)
    library = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    rows = tokens.decode(tokens.encode(documents(texts), path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text), text[:50]
        assert bytes(r["bytes"]).decode() == text


def test_no_texts_and_null_keys(spark, path):
    rows = spark.createDataFrame([(None, "one"), (None, "one"), (3, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, len(r["ids"])) for r in tokens.encode(rows, path).collect()) == [(0, 4), (0, 4), (3, 0)]
    assert tokens.decode(tokens.encode(rows.limit(0), path), path).count() == 0
