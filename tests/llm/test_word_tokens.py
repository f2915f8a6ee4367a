"""Words encoded in bulk have the ids that the tokenizers library gives them."""

import random

from tillwise.llm.packing import tokenizer_file
from tillwise.llm.word_tokens import WordEncoder


def test_bulk_ids_equal_the_library_which_few_words_need():
    rng = random.Random(5)
    # Words made up for the test: mixed scripts, digits, marks and punctuation.
    plain = ["".join(rng.choices("aeinrstDßéÉøŽ0179'''.,$%&*(-@\\`~[|_^", k=rng.randint(0, 12))) for _ in range(20_000)]
    plain += [f"{a}'{b}" for a in ("it", "We", "$", "7", "") for b in ("s", "T", "re", "ve", "ll", "d", "m", "rest", "")]
    other = ["".join(rng.choices("asHİΣςжЖ̱́ \u0085\x1c\x00\x7f÷ªºǅK½٣😀'.", k=rng.randint(1, 8))) + "中" for _ in range(5_000)]
    encoder = WordEncoder(tokenizer_file())
    assert encoder.merge
    library, asked = encoder.long, []
    encoder.long = lambda words: asked.extend(words) or library(words)
    words = rng.sample(plain + other, len(plain + other))
    assert encoder.encode(words).to_pylist() == library(words).to_pylist()
    assert asked and not set(asked) & set(plain)
