"""Small test corpora. All texts, insults and addresses are synthetic."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.support.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WORDS = ["".join(letters) for letters in product("bdgklmnprst", "aeiou", "lnrs", "aeo")]

# Column names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """block component_id draw fingerprint first_id ids label mix node number row
    row_key score size sorted_block start weight""".split()
)


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of random words, with a paragraph break every three sentences."""
    rng = random.Random(seed)
    separators = [" "] * 9 + [". "]
    separators = [*separators, *separators, *separators[:-1], ".\n"]
    return "".join(
        rng.choice(WORDS) + separators[i % len(separators)] for i in range(words)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, ties and duplicates."""
    return [
        *(
            (doc_id, prose(doc_id, 5 + 37 * (doc_id % 9)), f"s{doc_id % 3}")
            for doc_id in range(40)
        ),
        (40, None, "s0"),
        (41, "", "s1"),
        (42, " \t\r\n", None),
        (43, prose(43, 60_000), "s2"),
        (44, prose(1, 42), None),
        (
            45,
            "İSTANBUL'S ß ΟΔΟΣ e\u0301 \u0301x 12,5\xa0€ <|endoftext|>. 日本語 🙂\x00\x1c!",
            "É",
        ),
        (46, "one", "s0"),
        (46, "one", "s0"),
        (47, "same id", "s0"),
        (47, "but another text", "s1"),
        (None, prose(48), "s0"),
        (None, None, None),
        (-(2**63), "lowest id", ""),
        (2**63 - 1, "highest id", "only words"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame of documents, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("the caller's")))


def compute_component_ids(count: int, edges: list[tuple[int, int]]) -> list[int]:
    """For each node from 0 to `count - 1`, return the smallest node in its connected component."""
    components = [{node} for node in range(count)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return [min(component) for component in components]
