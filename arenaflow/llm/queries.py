"""The operations of this package over the tables of a folder, with production parameters.

Every function takes a session and a folder that holds ``<table>.parquet`` entries, works on all
rows of the whole table and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm import quality, repeats, toxicity
from arenaflow.llm.decontamination import leaked_items
from arenaflow.llm.html_text import extract_pages
from arenaflow.llm.near_duplicates import near_duplicates
from arenaflow.llm.neighbours import search
from arenaflow.llm.packing import pack_documents
from arenaflow.llm.phrases import collocations
from arenaflow.llm.sharding import shard_documents
from arenaflow.llm.token_counts import count_tokens
from arenaflow.llm.url_filter import judge_urls
from arenaflow.sources.store import read_table

#: Host, start of the path, and what happens to urls there.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 1024 tokens."""
    return pack_documents(spark, read_table(spark, root, "documents"), capacity=1024, with_ids=False)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    return count_tokens(read_table(spark, root, "documents"), limit=2048)


def shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, with no shard over 64 MiB of text."""
    return shard_documents(spark, read_table(spark, root, "documents"), limit=64 << 20)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    return extract_pages(read_table(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return search(spark, read_table(spark, root, "embeddings"), every=100, k=10)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of each document, learned from four fifths of the labels; the others are held out."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(documents, labels.where(~held_out))
    scored = toxicity.score_documents(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(spark, read_table(spark, root, "documents"), words=4, percent=80)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without any 200-byte string that occurs twice."""
    return repeats.digests(repeats.repeated_spans(spark, read_table(spark, root, "documents"), length=200, keep_first=False))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold, word for word or paraphrased."""
    return leaked_items(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learned without labels."""
    documents = read_table(spark, root, "documents")
    return quality.score_documents(documents, quality.fit(documents))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the rule for its url or by what its links connect it with."""
    return judge_urls(spark, read_table(spark, root, "pages"), URL_RULES)


def frequent_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(spark, read_table(spark, root, "documents"), least=100, most=5, share=100, top=2000)
