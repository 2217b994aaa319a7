"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.weeks import create_dataframe

# Synthetic test data: null, blank and very short texts, rare characters, and several kinds of whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "12 + 34 = 46",
    "  two  spaces   and\ttabs\n\n end ",
    "Ünïcödé É é ß 漢字かな 😀🧬 \U0002a6d6 é \x00\x7f",
    "no break     wide　 thin   ▁sign▁ \u0085 x",
    "it's we'll <|endoftext|> a  <|endoftext|>b <s> </s> <0x41>",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "size count key salt start end later pool side leader id root n_shingles component_id n_words removed n_tokens "
    "piece_ids decoded secrets lang_pred quality quality_score x node digest copies shard block rank score"
).split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at zero."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string")


def make_vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, list(rows), "vec_id long, embedding array<float>")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMN_NAMES, "odd.name with `marks`"]
        }
    )


def words(rng: Random, n_words: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def generate_text(
    rng: Random, n_words: int, syllables: str = "th er on an re he in ed"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    random_words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in random_words)


def collect_column_by_id(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.orderBy("doc_id").select(column).collect()]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
