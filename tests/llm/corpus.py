"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ung ein ich ü ver keit ß pf ge".split(),
    "fr": "é eau oi que ment è aux ç elle ou".split(),
    "es": "ción ñ ado os ez ll rr í ja mi".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
# Names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "score size shard slot rate copies keep fingerprint row part start position rank key count "
    "label domain word bucket lines removed site tail log_odds _salt _their_doc_id a.b"
).split()


def prose(seed: object, words: int = 60, lang: str = "en") -> str:
    """Generate deterministic synthetic text from the syllables of `lang`."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(
    texts: Iterable[str | None], lang: str | None = "en", first_id: int = 0
) -> list[dict]:
    """Build one document row per text, with sequential IDs."""
    return [
        {"doc_id": doc_id, "text": text, "lang": lang, "source": f"site{doc_id % 7}"}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_documents_by_language(**counts: int) -> list[dict]:
    """Generate the given number of documents for each language."""
    rows = []
    for lang, count in counts.items():
        texts = (prose((lang, n), 30 + n % 50, lang) for n in range(count))
        rows += documents(texts, lang, len(rows))
    return rows


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in each column, blank and long texts, extreme IDs and a duplicate."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12345 !?",
        "one",
        "Two WORDS",
        "ÉCOLE İ ß\u00a0x\u2003y 😀 漢字 \x00 \x1c",
        "\n".join(prose(n, 400) for n in range(100)),
    ]
    rows = documents(texts, first_id=9000)
    rows += [
        {"doc_id": None, "text": prose("no id"), "lang": "en", "source": "site1"},
        {"doc_id": -(2**63), "text": prose("lowest"), "lang": None, "source": "site1"},
        {"doc_id": 2**63 - 1, "text": prose("highest"), "lang": "en", "source": None},
    ]
    return rows + documents([prose("twice")], first_id=9100) * 2


def table(
    spark: SparkSession, rows: list[dict], schema: pa.Schema = SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows in random order and at most three partitions."""
    shuffled = random.Random(0).sample(rows, len(rows))
    return spark.createDataFrame(pa.Table.from_pylist(shuffled, schema)).coalesce(3)


def with_extra_columns(docs: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS` as a literal column containing its own name."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_extra_columns(rows: list[dict], *excluded: str) -> bool:
    """Return whether the columns from `with_extra_columns` are unchanged, ignoring `excluded`."""
    return all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in excluded
    )


def index_by_id(rows: Iterable[dict]) -> dict:
    """Index rows by `doc_id`."""
    return {row["doc_id"]: row for row in rows}


def sort_by_id(rows: Iterable[dict]) -> list[dict]:
    """Sort rows by `doc_id` ascending, nulls first."""
    return sorted(rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"]))


def query_documents(folder: str, query: str) -> list[dict]:
    """Run a DuckDB query against the documents in `folder` and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
