"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import create_local_df
from tests.support.messages import make_arrow_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row document words salt kept n_words line n_lines length offset passes draw".split()

_EXTRA_COLUMN_TYPES = dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}

_SYLLABLES = "ba co di fu ga he ji ko lu ma ne or pa qui ro sa te ul vi wo".split()


def words(seed: int, count: int) -> list[str]:
    """Generate random pseudo-words. Different seeds produce no significant n-gram overlap."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed: int, count: int = 80, per_line: int = 20) -> str:
    all_words = words(seed, count)
    lines = (
        " ".join(all_words[start : start + per_line])
        for start in range(0, count, per_line)
    )
    return "\n".join(line.capitalize() + "." for line in lines)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential ``doc_id`` values from zero."""
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3, "doc_id")


def collect_sorted_by_id(df: DataFrame, column: str) -> list:
    return [
        row[column]
        for row in sorted(df.toArrow().to_pylist(), key=lambda r: r["doc_id"])
    ]


def write_corpus(corpus_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a Parquet corpus, adding ``CONFLICTING_COLUMNS`` to every table, and return its path."""
    for name, columns in SCHEMAS.items():
        rows = [(*row, *CONFLICTING_COLUMNS) for row in tables.get(name, ())]
        pq.write_table(
            make_arrow_table(rows, pa.schema(columns | _EXTRA_COLUMN_TYPES)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def write_edge_case_corpus(corpus_dir: Path) -> str:
    """Write a corpus with nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    item = " ".join(words(100, 25))
    passage = " ".join(words(101, 60))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "1234 5678",
        "Ünï cöde \U0001f600 İß   nul\x00byte\r\nÜNÏ <|endoftext|> a|b #1 $2",
        "a b c a b c\nd\n\nd\n d\nd ",
        "echo " * 200,
        "x" * 50_000,
        prose(1, 30_000) + "\n" + item,
        f"{prose(2)} {item.upper()}, Short; ITEM! {prose(3)}",
        f"{prose(4)}\n{passage}",
        f"{passage} {prose(5)} token = 'made-up-value'",
        prose(6, 200),
        prose(6, 200) + " Extra.",
        *(prose(seed) + "\nAll rights reserved." for seed in range(10, 18)),
        *("$$$ ".join(words(seed, 70)) for seed in range(20, 24)),
    ]
    rows = [
        (doc_id, text, ("en", "de", None)[doc_id % 3], "web", None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[12], (13, prose(30), "en", None, 0)]
    rows += [
        (None, prose(31), "en", "web", 1),
        (None, texts[14], "de", "web", 1),
        (None,) * 5,
    ]
    page = (3, "u", f"<article><p>{prose(40, 30_000)}</article>")
    return write_corpus(
        corpus_dir,
        documents=rows,
        labels=[
            (16, 1, 0),
            (16, 1, 0),
            (17, 1, None),
            (17, 0, 0),
            (24, 0, 0),
            (None, 1, 1),
            (3, None, 0),
        ],
        benchmark=[
            (10, item),
            (9, item),
            (9, item),
            (2, "short item"),
            (3, None),
            (4, "?"),
            (None, "one"),
        ],
        pages=[
            (0, "u", None),
            (1, None, ""),
            (None, "u", "<p>Hi <![x &#xD800; <"),
            page,
            page,
        ],
    )


def run_duckdb_query(corpus_dir: str, query: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(str(Path(corpus_dir) / f"{table}.parquet")).select(
                *SCHEMAS[table]
            ).create_view(table)
        return connection.sql(query).arrow().read_all()


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with floats rounded, for order-independent comparison."""
    return Counter(
        tuple(
            round(value, 4) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
