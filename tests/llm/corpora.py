"""Small synthetic corpora for the tests."""

import random
import re
from importlib import resources

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import get_query_plan

# Tokenizer edge cases: whitespace variants, special tokens, contractions, mixed scripts and long character runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   \n\t ",
    " leading and trailing  ",
    "a\n  b \n c\r\n\r\n d\x0b e\x1c f\x00 g",
    "no\u00a0  break\u2003  space\u3000  and \u2581 mark\u2581\u2581 \u0085  end ",
    "it's I'LL we've 'd ' s",
    "<|endoftext|>x <|endoftext|> <|startoftext|><s> </s> <unk> <|endof",
    "ΟΔΟΣ İstanbul e\u0301 \u0301x ﬁn 数据 ไทย 👩‍👩‍👧 \ufffd a\u0558b\ua7ce1",
    "12345 3.14 !!!??? ...---===",
    "a" * 5001 + " " * 300 + "=" * 999 + "ab" * 700,
]


def generate_text(n_words, seed):
    """Generate ``n_words`` random words. Each seed produces a different sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeéghiklmnoprstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(1, rng.random())
    return " ".join(words)


def documents(spark, rows, n_partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    return docs.repartition(n_partitions, "doc_id")


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    names = """doc row key chunk bucket node label digest first start end size offset number rank tile seat bytes
        removed left name lot features n_tokens token_ids score host verdict shard block nearest page suffix""".split()
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def make_edge_case_rows():
    """Return the edge-case texts plus a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, 0)], -3))
    return [
        *rows,
        (40, "twice the same"),
        (40, "twice the same"),
        (41, "one text"),
        (41, "another"),
        (None, "no id"),
    ]


def read_sample_rows(sample_dir, table_name, *columns):
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_reference_sql(name):
    return resources.files("tallydock.llm").joinpath(f"sql/{name}.sql").read_text()


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def count_document_shuffles(df):
    """Count the shuffles of full document rows in the query plan, with auto broadcast joins disabled."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:row|valueSet)#",
                get_query_plan(df.select("*")),
            )
        )
    finally:
        conf.unset("spark.sql.autoBroadcastJoinThreshold")
