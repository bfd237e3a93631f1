"""Token counts of documents, with a cache so that no text is encoded twice.

The cache is a Parquet folder that maps the digests of a tokenizer and of a
text to the number of tokens. A run joins its documents with the cache, encodes
one copy of each text that is missing there, appends the new counts and takes
all counts from the cache. Only digests move for texts that are known.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from ..tables import read_table
from .words import limit_batches, pieces

#: Tokens that fit the context window that documents are packed into.
CONTEXT_TOKENS = 4096

CACHE = "tokenizer string, content binary, n_tokens bigint"


def read_model(path: str | None = None) -> bytes:
    """The content of a sentencepiece model; by default the one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def tokenizer_version(model: bytes) -> str:
    """A digest of all that a count depends on besides the text: the model and the library's version."""
    import sentencepiece

    return hashlib.sha256(model + sentencepiece.__version__.encode()).hexdigest()


@lru_cache(maxsize=2)
def processor(model: bytes):
    """One processor for each Python worker and model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def normalised(text: Column) -> Column:
    """The text as the tokenizer sees it: null is empty, and U+2581 is how the tokenizer writes a space."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("▁"), F.lit(" "))


def count_tokens(docs: DataFrame, cache: str, model: bytes | None = None, context: int = CONTEXT_TOKENS) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_bytes, n_tokens, over_limit (more than ``context`` tokens).

    ``cache`` is the folder of the cache; it is made where it doesn't exist yet.
    Null and empty texts have no tokens. Strings of special tokens in a text are
    ordinary text. Copies are encoded once, whatever their number; rows that
    repeat both a doc_id and its text may be encoded once each.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    model = model or read_model()
    version, shared = tokenizer_version(model), spark.sparkContext.broadcast(model)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encode = processor(shared.value).encode
        return pa.array([len(ids) for _, run in pieces(texts) for ids in encode(run, num_threads=1)], pa.int64())

    def stored() -> DataFrame:
        return spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version).select("content", "n_tokens")

    spark.createDataFrame([], CACHE).write.mode("ignore").partitionBy("tokenizer").parquet(cache)
    texts = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), normalised(F.col("text")).alias("text"))
    keyed = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    # The copy with the smallest doc_id is encoded. Joining by both keeps a large group of copies spread out.
    missing = keyed.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(stored(), "content", "left_anti")
    chosen = keyed.withColumn("copy", F.struct("content", "doc_id")).join(missing.select(F.struct("content", "doc_id").alias("copy")), "copy", "left_semi")
    (chosen.select(F.lit(version).alias("tokenizer"), "content", count("text").alias("n_tokens"))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))
    counts = stored().groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.drop("text").join(counts, "content", "left").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))


def document_token_counts(spark: SparkSession, source: str, cache: str | None = None) -> DataFrame:
    """Token counts of all documents. Without a ``cache`` folder a new one is begun."""
    return count_tokens(read_table(spark, source, "documents", ["doc_id", "text"]), cache or new_output_dir(spark, "token_counts"))
