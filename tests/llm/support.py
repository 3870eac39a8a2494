"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lagline.llm.corpus import TABLE_SCHEMAS
from lagline.llm.tasks import ddl_to_arrow_schema
from lagline.session import create_small_df

COMMON_WORDS = "the of and to a in is that it for was on".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two WORDS",
    "it's 3.14; they'll pay $1,000.50 (or 20% more)!",
    "ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 \u0301x 한국어 \u1112\u1161\u11ab",
    "no\u00a0break\u2003wide\x1cfile\x85next\u2028line\x00nul",
    "日本語のテキスト、空白なし。😀👩‍👩‍👧 𝔘𝔫𝔦",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endof",
    "  leading\n\n\n  and   trailing \n ",
]


def generate_text(seed, n_words: int) -> str:
    """Generate sentences of pseudowords mixed with about 25% common English words."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        pseudoword = "".join(
            rng.choices(
                ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "di", "pha"], k=3
            )
        )
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.25 else pseudoword
        words.append(
            word.capitalize() if i % 12 == 0 else f"{word}." if i % 12 == 11 else word
        )
    return " ".join(words)


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices("bcfgjwxyz", k=7))
    return " ".join(words)


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with edge-case and very long texts, duplicate texts and rows, and reused and null IDs."""
    typical_text = generate_text("usual", 200)
    long_text = generate_text("long", 30_000)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                typical_text,
                typical_text,
                long_text,
                long_text,
                f"{long_text} more",
            ]
        )
    )
    return [
        *rows,
        (100, typical_text),
        (100, typical_text),
        (101, generate_text(1, 40)),
        (101, generate_text(2, 40)),
        (None, typical_text),
        (None, "no id"),
    ]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def write_corpus(data_dir, **tables) -> str:
    for name, rows in tables.items():
        schema = ddl_to_arrow_schema(TABLE_SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))
