"""Small synthetic corpora and shared test helpers."""

import random
import re
from functools import lru_cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken

from shelfwatch.llm.tasks.merge_replay import SPLIT_PATTERN
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SYLLABLES = {
    "north": "ska fjo vik ul hei gar ny stor".split(),
    "south": "la mi cor añ ti bel os que".split(),
    "east": "жа ко ми ру вет на щи до".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row document verdict score rejected fingerprint component_id findings size offset target taken kept "
    "n_words ids host path rule features block_score place ticket key stratum license part rank distance _key_hash "
    "conversation turns state segments symbols tally cost audit found runs collapsed shard slot epoch piece"
).split()


def generate_text(seed, n_words=80, lang="north"):
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 8 + [". ", ".\n"]) for word in random_words
    ).strip()


def edge_case_documents():
    """Return rows with nulls in every column, blank and very long texts, and duplicate texts, rows and ids."""
    return [
        (1, None, "north", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\v\f", "south", None),
        (4, "One", "north", "b"),
        (5, "Two\xa0words 😀İß here", "north", "b"),
        (6, generate_text(6, 30_000), "north", "b"),
        (7, generate_text(7), "north", None),
        (7, generate_text(7), "north", None),
        (8, generate_text(7), None, "c"),
        (9, generate_text(9, lang="south"), "south", "c"),
        (9, generate_text(10, lang="east"), "east", "c"),
        (None, generate_text(11), "north", "a"),
        (None, None, None, None),
        (-(2**63), "12345 !!!", "east", "é"),
    ]


def add_conflicting_columns(df):
    """Add columns whose names collide with those the operators create."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))


def make_conversations_df(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, CONVERSATIONS_SCHEMA))


def edge_case_conversations():
    """Return rows with nulls in every column, ties, duplicates, unknown roles, large turn gaps and a very long text."""
    return [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 2, "assistant", "Salt.\n"),
        (2, None, "assistant", "Before all!"),
        (2, 3, None, None),
        (2, 3, "user", ""),
        (2, 3, "user", "Tied."),
        (2, 3, "user", "Tied."),
        (2, 9, "tool: é 100%+\n", " \t\r\n"),
        (3, None, None, "No role\xa0"),
        (4, -(2**40), "user", generate_text(4, 30_000) + "."),
        (4, 2**40, "assistant", "😀?"),
        (None, 0, "user", "No id."),
        (None, 1, "assistant", "None at all."),
    ]


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


@lru_cache(maxsize=2)
def library_encoder(vocabulary):
    ranks = {
        token: rank
        for rank, token in enumerate(vocabulary.tokens.to_pylist())
        if token is not None
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def write_documents(data_dir, rows):
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, f"{data_dir}/documents.parquet")
    return str(data_dir)


def run_sql(sql, data_dir, table):
    """Run a DuckDB query against one Parquet table in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
