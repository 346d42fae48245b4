"""Small test corpora. All texts, labels and pages are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "vo", "ni"],
    "bb": ["sch", "ü", "ber", "ge", "tz", "ach", "pf", "ei"],
    "cc": ["жу", "ра", "ко", "вы", "ль", "не", "ст", "мо"],
}
TOXIC_WORDS = [
    "grumbag",
    "grumbags",
    "snivelwort",
    "blatherskite",
    "dunderpate",
    "fopdoodle",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "fingerprint",
    "n_tokens",
    "count",
    "id_key",
    "text_key",
    "_hash",
    "_fields",
    "_number",
    "_range",
    "_copies",
    "_fingerprint",
    "shard",
    "bucket",
    "size",
    "a.b",
]

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)


def prose(seed: int, words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def insulting(seed: int, words: int, language: str = "aa") -> str:
    rng = random.Random(-seed)
    tokens = prose(seed, words, language).split() + rng.sample(TOXIC_WORDS, 3)
    rng.shuffle(tokens)
    return " ".join(tokens)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate rows and ids."""
    return [
        (9001, None, None),
        (9002, "", "aa"),
        (9003, " \t\r\n ", "aa"),
        (9004, "12 345 !?", None),
        (9005, "Two WORDS", "aa"),
        (9006, "É🏠\x00 a b <|endoftext|>\x0b▁", "bb"),
        (9007, prose(9007, 30_000), "aa"),
        (9008, "x" * 3_000, "aa"),
        (9009, prose(9009, 40), "aa"),
        (9009, prose(9009, 40), "aa"),
        (9009, prose(9010, 40), "aa"),
        (None, prose(9011, 40), "aa"),
        (None, None, None),
    ]


def table(spark: SparkSession, rows, schema: pa.Schema = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame with three partitions, padding short rows with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list, *replaced: str) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )
    assert all(len(set(row.__fields__)) == len(row) for row in rows)


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def decode_documents(sequences: list, tokenizer) -> dict[int | None, str]:
    """Decode each document from its packed parts, asserting that it ends with the EOS token."""
    ids_by_doc = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row.part):
        ids_by_doc[row.doc_id] += row.input_ids
    assert all(tokens.pop() == tokenizer.end_id for tokens in ids_by_doc.values())
    return {
        doc_id: b"".join(tokenizer.tokens[t] for t in tokens).decode()
        for doc_id, tokens in ids_by_doc.items()
    }
