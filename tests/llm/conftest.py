import os
import random

import pyarrow.parquet as pq
import pytest

from tests.support import get_data_dir
from workhorizon.llm.queries import TOKENIZER_FILE

# Names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = (
    """row record hits counts host block bit number parsed references _digest a.b
    group shard support buckets row_id part prefix finding_0""".split()
)


@pytest.fixture(scope="session")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def table_rows(folder):
    def read_rows(name, *columns):
        table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
        return list(zip(*table.to_pydict().values()))

    return read_rows


@pytest.fixture(scope="session")
def sample_docs(table_rows):
    return table_rows("documents", "doc_id", "text")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture
def prose():
    """Return a factory for random-word text, seeded for reproducibility."""
    rng = random.Random(1)

    def generate_text(num_words):
        return " ".join(
            "".join(rng.choices("aeghilnorstué", k=rng.randint(2, 8)))
            for _ in range(num_words)
        )

    return generate_text


@pytest.fixture
def odd_docs(prose):
    """Return edge-case documents.

    Covers null, blank and very long texts; null, negative and duplicate ids; unusual whitespace.
    """
    duplicate_text = prose(70)
    return [
        (-5, None),
        (100, ""),
        (101, " \t\n\r\x0b\x0c "),
        (102, "ÀB c d\x85e\x1ff 😀\x00g\n\nZ"),
        (103, prose(60_000)),
        (104, "x" * 30_000),
        (105, duplicate_text),
        (105, duplicate_text),
        (105, prose(55)),
        (None, duplicate_text),
        (None, None),
        (2**62, duplicate_text.replace(" ", "\n")),
    ]


@pytest.fixture(scope="session")
def with_clashing_columns(spark):
    """Return a DataFrame factory that adds ``CONFLICTING_COLUMNS``, each holding its own name."""

    def create_df(rows, schema="doc_id bigint, text string"):
        extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
        return spark.createDataFrame(
            [(*row, *CONFLICTING_COLUMNS) for row in rows], f"{schema}, {extra_fields}"
        )

    return create_df


@pytest.fixture(scope="session")
def collect_intact():
    """Return a helper that collects rows and asserts that the conflicting columns are unchanged."""

    def collect(df):
        rows = df.collect()
        assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
        return rows

    return collect
