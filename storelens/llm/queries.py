"""Jobs over the text tables of a folder: ``documents``, ``benchmark``, ``pages``, ``labels``, ``conversations``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import chat, hosts
from storelens.llm.codes import encoded_vectors
from storelens.llm.compression import fit_quality, quality_scores
from storelens.llm.contamination import contamination
from storelens.llm.jaccard import near_duplicates
from storelens.llm.outliers import judge_quality
from storelens.llm.pieces import encoded_as, model_bytes
from storelens.llm.repair import repaired_conversations
from storelens.llm.secrets import find_secrets, fit_tagger, learning_sample
from storelens.llm.severity import fit_severity, graded_sample, severity
from storelens.llm.sharding import shard
from storelens.llm.suffixes import without_repeats

#: List rules on hosts and paths that go before a host's reputation.
ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and whether that is too much."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies together."""
    placed = shard(_table(spark, tables_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by rules and by how their hosts' labelled pages turned out.

    A page's address ends in the id of the document made from it, which carries the label.
    """
    pages, labels = _table(spark, tables_dir, "pages"), _table(spark, tables_dir, "labels")
    made = F.regexp_extract(F.coalesce("url", F.lit("")), "://[^/?#]*/[^/?#]+/([0-9]+)", 1).try_cast("long")
    outcomes = pages.select(hosts.host(F.col("url")).alias("host"), made.alias("doc_id")).join(labels, "doc_id")
    return hosts.judge_pages(pages, outcomes.select("host", F.col("quality").alias("good")), ALLOWED, BLOCKED)


def transcript_digests(events: DataFrame) -> DataFrame:
    """What the transcripts made from an event log say when read back, as counts and digests."""
    read = chat.read_back(chat.rendered(chat.final_messages(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the documents that pass the quality rules."""
    judged = judge_quality(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""

    def fold(ids, spans, encoder):
        names = encoder.names
        listed = ",".join([names[i] for i in ids])
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(encoder.decoder.decode(ids).encode()).hexdigest()

    return encoded_as(_table(spark, tables_dir, "documents"), model_bytes(), fold, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, named by its smallest id."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of the toxic content of each document."""
    documents = _table(spark, tables_dir, "documents")
    grades, words = graded_sample(documents, _table(spark, tables_dir, "labels"))
    return severity(documents, fit_severity(grades, words))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that stand elsewhere too."""
    cut = without_repeats(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the ids is held out from the labels learnt from."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(documents, labels.where(~held_out))
    return quality_scores(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    documents = _table(spark, tables_dir, "documents")
    found = find_secrets(documents, fit_tagger(learning_sample(documents)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    by_rule = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(by_rule).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, with a digest of what it says afterwards."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = repaired_conversations(turns, conversations)
    return repaired.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.sha2(said.cast("binary"), 256).alias("repaired_sha256")
    )


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors as four one-byte codes, with what the codes lose."""
    coded = encoded_vectors(_table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.vectors.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
