"""Small test corpora. All words, languages and labels are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
SYLLABLES = {
    "aa": "ta ke mi no ru sa ho ki ne mu".split(),
    "bb": "sch ung ber ein tz ach ver ü ge lich".split(),
    "cc": "eau que oi ré ment ç eux le ai tion".split(),
}
INSULTS = "grumblewort snarf blighter dunderhead".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "x",
    "12 + 34",
    "a\x00b \x00",
    "non\u00a0breaking\u2003spaces\x85here\x1c",
    "İ ß ÀÉ 日本語 🙂 e\u0301",
    "  two  ▁marks▁ \r\n and <s> ends  ",
    "a" * 3000,
    "ab " * 2000,
]
# Names that the operators use for their internal columns.
COLLIDING_COLUMNS = """row key count block group node label value result variant ticket stretch language
    decision possible_hit starts middle weight schedule step content""".split() + [
    "odd.name"
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def mutate_text(
    rng: random.Random,
    text: str,
    num_changes: int,
    replacements: list[str] | None = None,
) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = (
            rng.choice(replacements) if replacements else generate_text(rng, 1, "bb")
        )
    return " ".join(words)


def frame(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def preserves_colliding_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def labelled_corpus(num_docs: int = 420) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels: one in five is toxic, and one in seven is low quality."""
    rng, docs, labels = random.Random(5), [], []
    for doc_id in range(num_docs):
        language = rng.choice(list(SYLLABLES))
        is_toxic = doc_id % 5 == 0
        is_low_quality = doc_id % 7 == 0
        text = generate_text(rng, rng.randint(60, 160), language)
        text = mutate_text(rng, text, 3, INSULTS) if is_toxic else text
        text = (
            rng.choice([text.upper(), text.replace(" ", "### ")])
            if is_low_quality
            else text
        )
        docs.append((doc_id, text, language, f"s{doc_id % 4}", len(text)))
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return docs, labels


def write_corpus(folder: Path, docs: list[tuple], labels: list[tuple]) -> str:
    for name, rows, schema in (
        ("documents", docs, DOCUMENT_SCHEMA),
        ("labels", labels, LABEL_SCHEMA),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
