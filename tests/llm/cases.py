"""Documents made up for the tests."""

import random

ODD_TEXTS = [None, "", " ", "\n", "\n\n a\n", "A", "x" * 5000, "ab " * 3000, "é", "naïve café — ☃ \U0001f600", "a\x1cb!\x1c's",
             "a  b   c \n  d\t\n e ", "nbsp   x  y", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>",
             "it's we'll I'M '' 's 'S", "123 456a7 ½ ²", "\r\n\r\n x", "\x00\x01 \x7f", "end  ", "  start"]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(count)]


def documents(seed: int = 1, size: int = 60) -> list[tuple]:
    """Rows of ``(doc_id, text)``: odd texts, prose, copies, near copies and
    passages and lines that several documents share."""
    rng = random.Random(seed)
    passages = [" ".join(words(rng, 30)) for _ in range(4)]
    lines = ["Share this page", "  SHARE this page\t", "Terms of use"]
    texts = list(ODD_TEXTS)
    while len(texts) < size:
        kind = rng.random()
        if kind < 0.2 and texts[-1]:
            texts.append(rng.choice(texts))
        elif kind < 0.4:
            own = words(rng, rng.randint(40, 200))
            texts.append(" ".join(own))
            own[len(own) // 2] = "changed"
            texts.append(" ".join(own))
        else:
            parts = [" ".join(words(rng, rng.randint(1, 40))) for _ in range(3)]
            parts.insert(rng.randint(0, 3), rng.choice(passages))
            parts.insert(rng.randint(0, 3), rng.choice(lines))
            texts.append(rng.choice(["\n", " "]).join(parts))
    ids = rng.sample(range(3 * len(texts)), len(texts))
    return list(zip(ids, texts))
