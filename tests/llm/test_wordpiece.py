"""Word-piece counts equal those of greedy matching that builds every piece."""

from __future__ import annotations

import os
import random

from tokenizers import models

from orderlake.llm import wordpiece


def greedy(word: str, initial: set[str], continuing: set[str]) -> int:
    start, n = 0, 0
    while start < len(word):
        pieces = continuing if start else initial
        end = next((e for e in range(len(word), start, -1) if word[start:e] in pieces), None)
        if end is None:
            return 1
        start, n = end, n + 1
    return n


def test_random_vocabularies_match_greedy_search():
    rng = random.Random(5)
    for _ in range(300):
        def piece():
            return "".join(rng.choices("abc", k=rng.randint(1, 5)))
        initial, continuing = {piece() for _ in range(rng.randint(1, 9))}, {piece() for _ in range(rng.randint(1, 9))}
        counter = wordpiece.PieceCounter(initial, continuing)
        for _ in range(60):
            word = "".join(rng.choices("abcd", weights=[5, 5, 5, 1], k=rng.randint(1, 12)))
            assert counter.count(word) == greedy(word, initial, continuing), (word, initial, continuing)


def test_words_may_begin_with_the_bare_start_sign():
    rng = random.Random(7)
    for _ in range(300):
        initial, continuing = ({"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(rng.randint(1, 6))} for _ in range(2))
        counter = wordpiece.PieceCounter(initial | {""}, continuing)
        for _ in range(40):
            word = "".join(rng.choices("abc", k=rng.randint(1, 10)))
            assert counter.count(word) == greedy("_" + word, {"_" + p for p in initial | {""}}, continuing), (word, initial, continuing)


def test_no_script_counts_long_words_as_one_piece():
    counts = wordpiece.chunk_counts(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert min(counts[w] for w in ("строительство", "территория", "대한민국", "你好今天天气很好")) > 1


def test_counts_match_the_word_piece_model_of_the_tokenizers_library():
    initial, continuing = wordpiece.byte_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocab = {t: i for i, t in enumerate(dict.fromkeys(["[UNK]", *initial, *("##" + t for t in continuing)]))}
    model = models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=1000)
    counter = wordpiece.PieceCounter(initial, continuing)
    for word in ["thethtionwh", "unbelievable", "x", "Antidisestablishmentarianism", "Ã©tÃ©", "aaaaaaaaaaaaaaaaaaaaaaab", "%%%$$$"]:
        assert counter.count(word) == len(model.tokenize(word))


def test_null_empty_and_long_texts(spark):
    # Made-up texts with their expected number of pieces relative to one another.
    rows = [(1, None), (2, ""), (3, " \n"), (4, "the cat"), (5, "the cat " * 20_000), (5, "the cat")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = [r.n for r in df.select(wordpiece.piece_count(df.text, path).alias("n")).collect()]
    assert got == [0, 0, 0, 2, 40_000, 2]
