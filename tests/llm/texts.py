"""Synthetic text samples and generators for tests."""

import random
import re

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c\n",
    "a",
    "two words",
    "\n\nlead and trail \n\n",
    "ÉCOLE Straße İstanbul ΟΔΟΣ ǅ ﬁn",
    "é a ́b.́ 가",
    "no break   wide   x　 y\x85 z\x1c w​ ﻿",
    "漢字かな 😀👍🏽 \U0001d54f",
    "nul\x00 and\x01 controls\x7f",
    "it's they'RE we'll ''s 123 4.5,6 a.b,c...",
    "x\r\nx\r\nx\n",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words, alphabet="etaoinshrdlucmfwypé"):
    """Generate text from a small synthetic vocabulary, averaging about 12 words per line."""
    vocab_rng = random.Random(alphabet)
    weights = [1 / (rank + 2) for rank in range(len(alphabet))]
    vocab = [
        "".join(vocab_rng.choices(alphabet, weights, k=vocab_rng.randint(2, 9)))
        for _ in range(4000)
    ]
    rng = random.Random(seed)
    sampled_words = rng.choices(
        vocab, [1 / (rank + 3) for rank in range(len(vocab))], k=n_words
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [9, 1, 1, 1])[0]
        for word in sampled_words
    ).strip()


def apply_random_edits(text, n_edits, rng, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text
