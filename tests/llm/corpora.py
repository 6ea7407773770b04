"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Nulls, blank texts, duplicate rows, one id shared by two texts, and unusual characters.
EDGE_CASE_ROWS: list[Row] = [
    (-7, None),
    (9001, ""),
    (9002, " \t\r\n\v\f "),
    (None, "a text without an id, with more words than a shingle has"),
    (None, None),
    (9003, "one row that was delivered twice, word for word"),
    (9003, "one row that was delivered twice, word for word"),
    (9004, "the first of two texts under one id"),
    (9004, "quite another piece of writing, filed by mistake"),
    (
        9005,
        "ÀB İi ß ǅ 漢字 🙂🙂 no break em space nel\x85 nul\x00 sep\x1c <|endoftext|>",
    ),
    (2**62, "Solo"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row count size hash chunk place recipe kept keep_id n_rows node component a b score rate"
    " copies target stratum term line lines ids words label toxic block shard"
    " _salt _ways dotted.name"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba do fi gu ka le mi no pu ra se ti vo wa zu é ün".split()


def frame(spark: SparkSession, rows: Sequence[tuple], *extra_cols: str) -> DataFrame:
    """Create a three-partition DataFrame with doc_id, text and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_cols), pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


class TextGenerator(random.Random):
    """Generate text from a synthetic vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed: int, vocabulary: int = 2000):
        super().__init__(seed)
        self.vocabulary = [
            "".join(self.choices(_SYLLABLES, k=self.randint(1, 4)))
            for _ in range(vocabulary)
        ]
        self.weights = [1 / (rank + 2) for rank in range(vocabulary)]

    def words(self, count: int) -> list[str]:
        return self.choices(self.vocabulary, self.weights, k=count)

    def line(self, count: int) -> str:
        return " ".join(self.words(count))

    def prose(self, count: int) -> str:
        separators = self.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=count)
        words = [
            word.title() if self.random() < 0.1 else word for word in self.words(count)
        ]
        return "".join(word + separator for word, separator in zip(words, separators))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.choice(self.vocabulary)
        return " ".join(words)
