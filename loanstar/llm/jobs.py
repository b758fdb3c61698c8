"""The corpus operators as jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

``documents`` has doc_id, text, lang and source; ``pages`` page_id, url and
html; ``embeddings`` vec_id, embedding and label. Each job reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanstar.session import new_output_dir

from .archives import read_archives, write_archives
from .byte_pairs import decode_tokens, encode_tokens
from .frames import freeze
from .lattice_scores import score_documents
from .main_text import extract_main_text
from .mixing import level_targets, mix_sources, mixed_rows
from .near_duplicates import find_near_duplicates
from .packing import pack_documents
from .quality_rules import WORD, judge_quality
from .repeats import remove_repeats
from .shards import shuffle_into_shards, write_shards
from .vector_join import link_vectors
from .whitening import fit_whitening, identity_error, whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: str = "text") -> Column:
    """Words of ``text``; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets by source: weights 3, 1, 2 in turn by name (null last), ``share`` of all sizes, ``most`` times a source's own."""
    sizes = sized.groupBy("source").agg(F.sum("size").cast("double").alias("size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return level_targets(sizes.withColumn("weight", F.get(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (turn - 1) % 3)), share, most)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the documents of all sources by weight and count the words of each that the mix holds."""
    row = F.struct("_metadata.file_path", "_metadata.row_index")  # doc_id may repeat or be null
    # Whole documents in a column of their own, so that no name of theirs can clash.
    docs = _table(spark, folder, "documents").select(row.alias("row"), F.struct("*").alias("doc"), "source", word_count().alias("size"))
    sized = freeze(docs.select("row", "doc.doc_id", "source", "size"))
    targets = freeze(source_targets(sized))
    mix = mixed_rows(mix_sources(docs.drop("size"), targets, word_count("doc.text")))
    taken = mix.groupBy(F.col("row").alias("drawn")).agg(
        F.sum(word_count("doc.text")).alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards")
    )
    of = targets.select(F.col("source").alias("of"), F.col("size").cast("long").alias("source_size"), "target")
    return sized.join(of, F.col("source").eqNullSafe(F.col("of"))).join(taken, F.col("row") == F.col("drawn"), "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and list what the files hold."""
    path = new_output_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")


def strip_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occurred before."""
    left = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length("kept_bytes") + F.col("n_removed")
    return left.select("doc_id", n_bytes.cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(_table(spark, folder, "documents"), held_out, F.col("lang"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    decoded = decode_tokens(encode_tokens(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "token_ids", "n_tokens"))
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Write all documents to shards with equally many and list what the shards hold."""
    docs, text = _table(spark, folder, "documents"), F.coalesce(F.col("text"), F.lit(""))
    row_bytes = docs.agg(F.avg(F.octet_length(text))).first()[0] or 0
    dealt = shuffle_into_shards(docs, shards, row_bytes=int(row_bytes) + 100)  # the other columns are short
    path = new_output_dir(spark, "shards")
    write_shards(dealt, path)
    written = spark.read.schema(dealt.schema).parquet(path)
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge_quality(_table(spark, folder, "documents"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors of a label."""
    return link_vectors(_table(spark, folder, "embeddings"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, at a similarity of 0.85."""
    return find_near_duplicates(_table(spark, folder, "documents"), percent=85)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list the pieces with their places."""
    packed = pack_documents(_table(spark, folder, "documents"), size=2048)
    return packed.select(
        "doc_id",
        "piece",
        (F.col("piece") * F.lit(2048).cast("long")).alias("start"),
        F.col("length").cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """A row for each vector (vec_id, embedding in whole numbers) and leading component, with how good the fit is."""
    vectors = freeze(vectors)
    fit = fit_whitening(vectors, components)
    white = freeze(whiten(vectors, fit).drop("embedding"))
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "at").alias("explained"),
        F.lit(identity_error(white)).alias("identity_error"),
    )
