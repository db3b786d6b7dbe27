"""Synthetic documents and helpers for the corpus tests, with reference implementations."""

import random
import re
from collections import Counter
from itertools import accumulate, product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

_SYLLABLES = {"aa": "ka lo mi ne su ta ri po", "bb": "zé vü gra bo fi dra wu jo"}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """key document copy score label digest serial line number node root size weight target
    taken start end spans word count n_words kept token_ids decoded text_sha256 position"""


def prose(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences of synthetic words whose frequencies follow Zipf's law."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    vocabulary = [
        "".join(parts) for n in (1, 2, 3, 4) for parts in product(syllables, repeat=n)
    ]
    weights = list(accumulate(1 / (rank + 2) for rank in range(len(vocabulary))))
    words = rng.choices(vocabulary, cum_weights=weights, k=n_words)
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text using one of four corruptions, selected by the seed."""
    words = prose(seed, n_words).split()
    corrupted_variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [f"{word}{seed}x |" for word in words],
        [word for word in words[:8] for _ in range(n_words // 8)],
    ]
    return " ".join(corrupted_variants[seed % 4])


def replace_words(text: str, *positions: int, prefix: str = "edit") -> str:
    """Replace the word at each given position with a numbered placeholder."""
    words = text.split()
    return " ".join(
        f"{prefix}{n}" if n in positions else word for n, word in enumerate(words)
    )


def make_document(doc_id, text, lang="aa", source="web") -> dict:
    return dict(
        zip(
            DOCUMENTS_SCHEMA.names,
            (doc_id, text, lang, source, text and len(text) or None),
        )
    )


def make_documents(texts, first_id: int = 0) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in every column, empty and very long texts, duplicate rows and IDs."""
    return [
        make_document(9001, None),
        make_document(9002, "", lang=None),
        make_document(9003, " \t\n\r\x0b\x0c ", source=None),
        make_document(None, prose(9004), lang=None, source=None),
        make_document(None, None, lang=None, source=None),
        *[make_document(9005, prose(9005))] * 3,
        make_document(9005, prose(9006), source=""),
        make_document(-(2**63), "one"),
        make_document(
            2**63 - 1, "Ünï İstanbul ΣΊΣΥΦΟΣ 漢字 🙂 x y \x00 it's", lang="other"
        ),
        make_document(9007, prose(9007, 90_000)),
        make_document(9008, "x" * 100_000),
        make_document(9009, "again " * 20_000),
    ]


def documents(spark, rows: list[dict]):
    """Create a DataFrame with three partitions, so colocating related rows requires a shuffle."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS.split()}
    )


def make_labels_df(spark, id_label_pairs: list[tuple]):
    schema = pa.schema({"doc_id": "int64", "label": "int32"})
    rows = [dict(zip(schema.names, pair)) for pair in id_label_pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def write_corpus(data_dir: Path, rows: list[dict], labels: list[tuple] = ()) -> str:
    """Write documents and (doc_id, quality, toxic) labels as Parquet and return the directory."""
    data_dir.mkdir(exist_ok=True)
    schema = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(statement).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_bag(words: list[str], width: int = 5) -> Counter:
    starts = range(max(len(words) - width + 1, 1))
    return Counter(" ".join(words[start : start + width]).lower() for start in starts)


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
