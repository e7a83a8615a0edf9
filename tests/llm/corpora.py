"""Small test datasets for the corpus operators. All texts and vectors are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flatgauge.operators.lookup import local_frame

SYLLABLES = ["ka", "lo", "mi", "ren", "Tu", "sä", "ño", "vex", "ß", "or", "語", "pli"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ONE",
    "two words",
    "a\x00b c d  e\x85 😀",
    "<|endoftext|> x",
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "block bucket component_id content copies count document draw dropped fraction is_probe kept label_hash length "
    "line_hash lines n_links n_rows node offset piece place point quality rank row row_hash score shard size start "
    "target text_hash weight _salt"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1) + "q"
    return " ".join(words)


def assign_random_ids(rng: random.Random, values: list) -> list[tuple]:
    """Pair each value with a unique random ID. IDs may be negative and are independent of the input order."""
    return list(zip(rng.sample(range(-50, 5 * len(values)), len(values)), values))


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES}
    ).repartition(3)


def make_documents_frame(spark, rows, schema="doc_id long, text string"):
    return with_clashing_columns(local_frame(spark, rows, schema))


def read_stored_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
