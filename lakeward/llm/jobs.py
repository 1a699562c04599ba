"""Runnable text jobs ``job(spark, root)`` over a folder holding ``<table>.parquet``.

Each applies one operator to a whole table and reports a row per document,
page or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import byte_bpe, class_ngrams, collocations, decontaminate, jaccard_join, license_scan, quality_classifier, quality_rules, repeated_passages, secret_scan, warc
from lakeward.session import run_dir
from lakeward.sources.tables import read_table


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    docs = read_table(spark, root, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode(spark, F.col("text")).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(spark, F.col("ids")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    cut = repeated_passages.remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits and where it ends."""
    docs, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    hits = decontaminate.benchmark_hits(spark, F.col("text"), items)
    return docs.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality probability of every document; a quarter of the ids is held out of training."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality_classifier.fit(docs, labels.filter(~held_out), "doc_id", "quality")
    scored = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_classifier.score(spark, F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.ACCEPT).cast("int"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and report the records as read back from them."""
    pages = warc.plan_revisits(read_table(spark, root, "pages"), "page_id", "html")
    files = warc.write_archives(pages, run_dir(spark, "archives"), "page_id", "url", "html")
    return warc.read_archives(files).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document, from phrases that always count and from the signature rules."""
    found = read_table(spark, root, "documents").select(
        "doc_id", license_scan.word_count(F.col("text")).alias("n_words"), license_scan.scan(F.col("text")).alias("found")
    )
    label = F.create_map(*(F.lit(part) for pair in license_scan.PHRASES.items() for part in pair))
    base = F.coalesce(F.transform("found.phrases", lambda p: label[p["found"]]), F.array().cast("array<string>"))
    ruled = F.coalesce(F.transform("found.detections", lambda d: d["label"]), F.array().cast("array<string>"))
    sure = F.array_max(F.transform("found.detections", lambda d: d["confidence"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform("found.phrases", lambda p: p["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("found.phrases", lambda p: p["first"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, ruled)), ",").alias("labels"),
        F.coalesce(sure, F.lit(0.0)).alias("score"),
    )


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether fixed and learned rules keep it."""
    path = run_dir(spark, "document-counts")
    quality_rules.with_counts(read_table(spark, root, "documents").select("doc_id", "text")).write.parquet(path)
    docs = spark.read.parquet(path)
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    rules = quality_rules.learn(docs.join(labels, "doc_id"), "counts", "quality", "doc_id")
    counts = F.col("counts")
    failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return docs.select("doc_id", *(counts[n].alias(n) for n in names), failed.alias("base_failed"), (~failed & rules.accepts(counts)).alias("kept"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a class-based model; a seventh of the ids is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = class_ngrams.fit(docs.filter(~held_out))
    lm = F.col("lm")
    return class_ngrams.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        lm["n_tokens"].alias("n_tokens"),
        lm["n_known"].alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        lm["word_score"].alias("base_score"),
        lm["class_score"].alias("score"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and group of similar documents of every document."""
    docs = read_table(spark, root, "documents")
    sets = jaccard_join.shingle_sets(docs)
    joined = sets.filter("size IS NOT NULL").join(jaccard_join.similar_groups(docs, sets=sets), "doc", "left")
    return joined.select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, by fixed patterns and by character models learned from what those find."""
    path = run_dir(spark, "secrets")
    read_table(spark, root, "documents").select("doc_id", secret_scan.find(F.col("text")).alias("found")).write.parquet(path)
    docs = spark.read.parquet(path)
    ratios = secret_scan.learn(secret_scan.samples(docs))
    base = {kind: F.col("found")[kind] for kind in secret_scan.PATTERNS}
    return docs.select(
        "doc_id",
        *(F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in base.items()),
        F.sha2(secret_scan.listed(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed(base | {"random": secret_scan.random_words(F.col("found.words"), ratios)}).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases whose words belong together, best first."""
    return collocations.collocations(collocations.frequent_phrases(read_table(spark, root, "documents")))
