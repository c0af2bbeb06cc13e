"""Small synthetic corpora and shared helpers for the tests."""

import random
import string

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "group",
    "lane",
    "draw",
    "key",
    "label",
    "position",
    "site",
    "a.b",
    "Count",
)

_VOCABULARY_RNG = random.Random(0)
WORDS = [
    "".join(_VOCABULARY_RNG.choices(string.ascii_lowercase, k=3 + n % 6))
    for n in range(3000)
]
COMMON_WORDS = ["the", "a", "is", "of", "and", "to"]


def generate_text(rng, num_words):
    """Generate a text of ``num_words`` random words, about 30% of them from ``COMMON_WORDS``."""
    word_pools = (
        COMMON_WORDS if rng.random() < 0.3 else WORDS for _ in range(num_words)
    )
    return " ".join(map(rng.choice, word_pools))


def replace_random_words(rng, text, num_replacements):
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.getrandbits(40):x}"
    return " ".join(words)


LONG_TEXT = generate_text(random.Random(1), 60_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "one", "b"),
    (5, "the same row twice, and the same row twice", "b"),
    (5, "the same row twice, and the same row twice", "b"),
    (5, "another text under the same id", "é"),
    (None, "a text without an id", None),
    (None, None, None),
    (-7, "😀 é\u00a0x \x00 日本語\n日本語\n日本語 <|endoftext|>", "Z"),
    (2**62, LONG_TEXT, "a"),
]


def table(spark, schema, records):
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema)).coalesce(2)


def make_documents(spark, texts):
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "a") for doc_id, text in enumerate(texts)],
    )


def labels(spark, records):
    return table(spark, LABEL_SCHEMA, records)


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(spark):
    """Create documents with nulls, blank and long texts, duplicate rows and IDs, and conflicting columns."""
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))


def assert_edge_case_rows_preserved(actual):
    """Assert that ``actual`` matches ``EDGE_CASE_ROWS`` in any order, with conflicting columns unchanged."""
    assert sorted(map(repr, (row[:3] for row in actual))) == sorted(
        map(repr, EDGE_CASE_ROWS)
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
