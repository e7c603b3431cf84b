"""Helpers for generating small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables for four synthetic languages.
SYLLABLES = {
    "aa": "ka ri mo ta ne shi ku yo wa".split(),
    "bb": "str ung ber ein lich zu pf ä ß".split(),
    "cc": "é oux eau ment que la ier on ç".split(),
    "dd": "ко ва ли ст но ра жи ще ду".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc_key text_key document spans rest kept verdict score node size digest tokens item items value rank block bucket
    count anchor start features toxic label probability token_ids fingerprint matches parsed root depth place level
""".split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` words in a synthetic language, with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) + separator
        for separator in separators
    ).strip()


def perturb_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace up to `num_edits` words in `text` with random numbers."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.randrange(10**9))
    return " ".join(words)


def generate_edge_case_rows(rng: random.Random, first_id: int = 9000) -> list[tuple]:
    """Generate rows with null, empty, blank and very long texts, duplicate rows, and reused, null and extreme IDs."""
    duplicate_text = generate_text(rng, 60)
    null_id_text = generate_text(rng, 60, "dd")
    texts = [
        None,
        "",
        " \n\t ",
        "x",
        "1234 !!",
        "a\x00b \U0001f600 İǅ\N{NO-BREAK SPACE}z",
        "ab" * 400,
        duplicate_text,
    ]
    return [
        *enumerate([generate_text(rng, 30_000, "cc"), *texts], first_id),
        (first_id + len(texts), duplicate_text),
        (first_id + len(texts), generate_text(rng, 50, "bb")),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (-(2**63), generate_text(rng, 40)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and string `extra_columns` from `rows`, plus the conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd. name"], lit("extra"))
    )
