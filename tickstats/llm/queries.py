"""The text operators applied to whole tables: each function takes the session
and the folder that holds the tables, and returns the full result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm import bpe, codebooks, exact, fingerprints, language, near, packing, quality, repeats, toxicity, urls, warc
from tickstats.llm.columns import id_and_text, shared_folder, stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """The part of the documents, by a hash of the id, that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens, and digests of ids and text."""
    file = tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode_documents(bpe.encode_documents(table(spark, folder, "documents"), file), file)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs, held_out = table(spark, folder, "documents"), _fold(5) == 0
    lexicon = toxicity.learn_lexicon(docs, table(spark, folder, "labels"), usable=~held_out)
    return _judged(toxicity.score_toxicity(docs, lexicon), held_out)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for all of the same text."""
    return exact.duplicate_groups(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from learning."""
    docs, held_out = table(spark, folder, "documents"), _fold(3) == 1
    model = quality.learn_quality(docs, table(spark, folder, "labels"), usable=~held_out)
    return _judged(quality.score_quality(docs, model), held_out)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, repeated payloads as revisits."""
    archives = shared_folder(spark, "archives")
    files = warc.write_archives(table(spark, folder, "pages"), archives)
    page = lambda name: F.regexp_replace(name, "^urn:page:", "").cast("long")
    return warc.read_archives(spark, archives, files).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with its verdict by rule or by learnt template."""
    rules = {
        "com/": "allow",
        "example.com/en/": "block",
        "www.example.com/en/": "allow",
        "net/es/": "block",
        "net/fr/": "block",
    }
    return urls.judge_urls(table(spark, folder, "pages"), rules)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, compared with that of the document after it and of an
    edited text: its second half replaced by the start of the document after it."""
    rows = id_and_text(table(spark, folder, "documents"), "doc_id", "text")
    add_hashes = lambda rows: fingerprints.with_fingerprint(rows, F.col("text"), "hashes")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = fingerprints.with_next(rows, ["text", "hashes"], buckets, add_hashes).withColumn("n_chars", F.char_length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.col("n_chars") - half), F.col("next_text").substr(F.lit(1), half))
    rows = rows.select("doc_id", "n_chars", "hashes", "next_hashes", edited.alias("edited"))
    rows = fingerprints.with_fingerprint(rows, F.col("edited"), "edited_hashes")
    own = F.col("hashes")
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_string(own).alias("fingerprint"),
        fingerprints.as_string(F.col("edited_hashes")).alias("edited_fingerprint"),
        fingerprints.likeness(own, F.col("edited_hashes")).alias("near_edited"),
        fingerprints.likeness(own, F.col("next_hashes")).alias("near_next"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates: nine tenths of the three-word shingles in common."""
    return near.near_duplicates(table(spark, folder, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that occur more than once."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 16 bytes, with its error, that of its label, and a digest of the codebooks."""
    codes, books = codebooks.compress_vectors(table(spark, folder, "embeddings"), positions=16, entries=64, rounds=2)
    codes = stored(codes)
    of_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from learning."""
    docs, held_out = table(spark, folder, "documents"), _fold(5) == 0
    told = language.tell_languages(docs, language.learn_languages(docs, usable=~held_out))
    return told.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")
