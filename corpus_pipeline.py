"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, sf_dir)`` with all documents that the stage
before it kept, and returns documents with the same columns; the last returns
token ids. :func:`run` writes the result of every stage, so that a lost
executor costs a part of one stage only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanstar.llm.byte_pairs import encode_tokens
from loanstar.llm.frames import freeze
from loanstar.llm.jobs import source_targets, word_count
from loanstar.llm.mixing import mix_sources, mixed_rows
from loanstar.llm.near_duplicates import find_near_duplicates
from loanstar.llm.quality_rules import judge_quality
from loanstar.llm.repeats import remove_repeats
from loanstar.session import new_output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; each row is judged by its own text, whatever its doc_id."""
    row = F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text", "lang", "source")))
    judged = judge_quality(docs.select(row.alias("doc_id"), "text", "lang", "source"))
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("__row")).distinct()
    return docs.withColumn("__row", row).join(rejected, "__row", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (similarity 0.8 or more).

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    copies = find_near_duplicates(docs, percent=80).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where(~F.col("kept"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that an earlier one has.

    A character that is cut goes as a whole.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeats(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    rest = F.regexp_replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), "\ufffd", "")
    text = F.when(F.col("n_removed") > 0, rest)
    left = left.select("doc_id", F.coalesce(text, "text").alias("text"), "others.*").withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A shuffled mix of the sources by weight; documents of sources with much weight come more than once."""
    whole = docs.select(F.struct("*").alias("doc"), "source")
    targets = freeze(source_targets(docs.select("source", word_count().alias("size"))))
    return mixed_rows(mix_sources(whole, targets, word_count("doc.text"))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_tokens(docs.select("doc_id", "source", "lang", "text")).drop("text")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mix", mix_by_source),
    ("encoding", encode),
]


def stages(spark: SparkSession, sf_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The documents in ``sf_dir``, then the written result of each stage, by name."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    yield "documents", docs
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    for _, docs in stages(spark, sf_dir):
        pass
    return docs


def report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents, words and token ids after each stage, by source and language, in the order of the stages.

    A document that the mix holds more than once counts as often. Words are null
    once texts are encoded, and token ids are null before.
    """
    counts = []
    for place, (name, docs) in enumerate(stages(spark, sf_dir)):
        encoded = "token_ids" in docs.columns
        counts.append(
            docs.groupBy(F.lit(place).alias("step"), F.lit(name).alias("stage"), "source", "lang").agg(
                F.count("*").alias("documents"),
                (F.lit(None).cast("long") if encoded else F.sum(word_count())).alias("words"),
                (F.sum("n_tokens") if encoded else F.lit(None).cast("long")).alias("token_ids"),
            )
        )
    return reduce(DataFrame.unionByName, counts).orderBy("step", "source", "lang")
