"""Convert raw documents to token ids in training order, materializing each stage as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from roadtide.llm import jobs, stages
from roadtide.llm.frames import short_lived_shuffles
from roadtide.runtime import materialize, release

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_dedup", stages.drop_near_duplicates),
    ("suffix_dedup", stages.cut_repeated_passages),
    ("mixing", stages.mix_sources),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`. Each stage reads the previous one's output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            previous, docs = docs, materialize(stage(spark, docs, sf_dir))
            release(previous)
    return docs
