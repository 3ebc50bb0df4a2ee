"""Generate synthetic test text from random syllables and English stopwords."""

import random

_SYLLABLES = "ba ne lo ri tu sam ver kel mo din sha por quel é".split()
_STOPWORDS = "the of and to a in is that".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOPWORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return [generate_word() for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    words = generate_words(rng, count)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, count, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, a navigation menu, repeated words or excess symbols."""
    words = generate_words(rng, count)
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(word for word in words[: count // 8] for _ in range(8)),
            "### ".join(words),
        ]
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
    return " ".join(words)
