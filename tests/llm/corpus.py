"""Small test corpora. All text is synthetic, generated from random syllables."""

import random
from collections import Counter

from tests.support import make_df, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc_key",
    "text_key",
    "spans",
    "lines",
    "dropped",
    "place",
    "_1",
    "label",
    "size",
    "n_removed",
    "slot",
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "tu",
    "ra",
    "si",
    "po",
    "ve",
    "du",
    "é",
    "ñu",
    "zo",
    "ba",
    "fi",
    "gu",
]


class TextGenerator(random.Random):
    def words(self, count, syllables=_SYLLABLES):
        return [
            "".join(self.choices(syllables, k=self.randint(2, 4))) for _ in range(count)
        ]

    def prose(self, count, syllables=_SYLLABLES):
        return " ".join(self.words(count, syllables))

    def edited(self, text, num_edits):
        words = text.split()
        for position in self.sample(range(len(words)), num_edits):
            words[position] = f"edit{self.randrange(10**9)}"
        return " ".join(words)


def make_edge_case_documents():
    """Return ``(doc_id, text)`` pairs with null, blank and very long texts, and null, duplicate and extreme ids."""
    generator = TextGenerator(99)
    duplicate_text = generator.prose(70)
    shared_text = generator.prose(80)
    return [
        *[
            (-1, None),
            (-2, None),
            (-3, ""),
            (-4, ""),
            (-5, " \t\r\n\x0b\x0c"),
            (-6, "?!"),
            (-7, "🏏\0 a\xa0b"),
        ],
        *[
            (None, None),
            (None, shared_text),
            (None, generator.prose(60)),
            (-(2**63), shared_text),
            (2**63 - 1, shared_text),
        ],
        *[(-8, duplicate_text)] * 3,
        *[
            (-9, f"{generator.prose(9)} {passage}")
            for passage in [generator.prose(60)] * 2
        ],
        (-10, generator.prose(170_000)),
        (-11, "x" * 3000),
    ]


def documents(spark, records, partitions=3):
    """Build a DataFrame from tuples of the leading ``DOCUMENT_SCHEMA`` fields, adding ``CONFLICTING_COLUMNS``."""
    extra_columns = [f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        make_df(spark, records, DOCUMENT_SCHEMA)
        .repartition(partitions)
        .selectExpr("*", *extra_columns)
    )


def to_multiset(result):
    """Return the rows of a DataFrame or list as a multiset, converting lists and spans to tuples."""

    def to_hashable(value):
        if isinstance(value, dict):
            return tuple(value.values())
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(
            to_hashable,
            result if isinstance(result, list) else rows(result, ordered=True),
        )
    )
