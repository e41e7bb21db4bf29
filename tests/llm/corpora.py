"""Small corpora of pseudo-words. All texts, toxic examples and benchmark items in these tests are synthetic."""

import itertools
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = {
    "north": ["ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ye", "ha", "jo"],
    "south": [
        "bré",
        "çon",
        "dña",
        "fò",
        "gri",
        "zz",
        "qué",
        "xa",
        "wé",
        "éu",
        "ch",
        "ss",
    ],
    "east": ["ба", "ве", "ги", "до", "жу", "зы", "кё", "ля", "мо", "ни", "пу", "ре"],
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score class_id group member root key keys count line tile spans kept leaks token_ids n_lines _row _salt _key0 a.b"
).split()


class TextGenerator:
    """Generate reproducible synthetic text from a long-tailed vocabulary."""

    def __init__(self, seed: int, language: str = "north"):
        self.pick = random.Random(seed)
        syllable_sequences = (
            itertools.product(SYLLABLES[language], repeat=length)
            for length in (1, 2, 3, 4)
        )
        self._vocabulary = list(map("".join, itertools.chain(*syllable_sequences)))
        self._totals = list(
            itertools.accumulate(
                1 / rank for rank in range(3, len(self._vocabulary) + 3)
            )
        )

    def words(self, num_words: int) -> list[str]:
        return self.pick.choices(
            self._vocabulary, cum_weights=self._totals, k=num_words
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def reworded(self, text: str, num_replacements: int) -> str:
        words = text.split(" ")
        for i in self.pick.sample(range(len(words)), num_replacements):
            words[i] = self.pick.choice(self._vocabulary)
        return " ".join(words)

    def mistyped(self, text: str, num_edits: int, alphabet: str = "abя😀") -> str:
        for _ in range(num_edits):
            pos = self.pick.randrange(len(text) + 1)
            text = (
                text[:pos]
                + self.pick.choice(["", *alphabet])
                + text[pos + self.pick.randrange(2) :]
            )
        return text


def documents(texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids starting at 0 and rows in random order across a few partitions."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return make_df("doc_id long, text string", rows)


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, lang)`` rows with nulls, empty and very long texts, and duplicate rows and ids."""
    text_gen = TextGenerator(99)
    duplicate_text = text_gen.text(60)
    long_text = "\n".join(text_gen.text(40) for _ in range(1200))
    return [
        (0, None, "north"),
        (1, "", None),
        (2, " \n\t\n", "north"),
        (3, "12 34 !!", "north"),
        (4, duplicate_text, "north"),
        (4, duplicate_text, "north"),
        (5, duplicate_text, None),
        (6, text_gen.text(50), "north"),
        (6, text_gen.text(50), "north"),
        (None, text_gen.text(50), "north"),
        (None, None, None),
        (-7, long_text, "north"),
        (2**62, "x" * 150_000, None),
        (8, "😀\x00é\r\n" + TextGenerator(98, "east").text(200), "east"),
    ]


def make_edge_case_documents() -> DataFrame:
    """Return the edge-case rows with extra columns whose names collide with those used by the operators."""
    df = make_df("doc_id long, text string, lang string", make_edge_case_rows())
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
