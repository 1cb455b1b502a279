"""Small corpora of prose that is made up for the tests, with every kind of odd row."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

# Input columns named like the operators' internal columns, to catch name collisions.
CONFLICTING_COLUMNS = (
    "count",
    "start",
    "length",
    "kept",
    "rank",
    "row",
    "line",
    "root",
    "id",
    "copies",
)

_SYLLABLES = "ka lo mi ne su ta vi ro pe du an el is om ur é ßa ñu".split()
_STOP_WORDS = "the of and to in a is that".split()


class TextGenerator:
    """Seeded generator of random text with frequent stop words and otherwise rare words."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def word(self) -> str:
        if self.random.random() < 0.3:
            return self.random.choice(_STOP_WORDS)
        return "".join(self.random.choices(_SYLLABLES, k=self.random.randint(2, 4)))

    def line(self, words: int) -> str:
        return " ".join(self.word() for _ in range(words)) + "."

    def text(self, lines: int = 4, words: int = 30) -> str:
        return "\n".join(self.line(words) for _ in range(lines))

    def edited(self, text: str, n_edits: int) -> str:
        """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = self.word() + "x"
        return " ".join(words)


def edge_case_texts() -> dict[int, str | None]:
    """Return null, blank, short, Unicode, very long and duplicate texts, with ids from -1 down."""
    generator = TextGenerator(0)
    duplicate_text = generator.text()
    texts = [
        None,
        None,
        "",
        " \t\n\r\x0b\x0c\n",
        "Word",
        "word",
        "two  Words",
        "no break space \x1cseparators\x85 \x00nul",
        "😀 astral 𝔘nicode İstanbul ΟΔΟΣ é 你好 " * 12,
        "it's <|endoftext|>  <|startoftext|>x don't!\r\n\r\nEnd ",
        "a" * 3000,
        duplicate_text,
        duplicate_text,
        generator.text(lines=30, words=400),
    ]
    return {-index: text for index, text in enumerate(texts, 1)}


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """The texts as a table with clashing columns, repeated rows and a row without an id."""
    rows = list(texts.items())
    if rows:
        rows += [*rows[-2:], (rows[-1][0], None), (None, "a row without an id")]
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} int" for name in CONFLICTING_COLUMNS)]
    )
    return make_dataframe(
        spark,
        [(*row, *[7] * (len(CONFLICTING_COLUMNS) - 1), None) for row in rows],
        schema,
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
