"""Jobs that apply the operators to the tables in a folder."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import (
    byte_bpe, exact_dedup, mixing, packing, quality_rules, secret_scan, simhash, token_counts, url_filter, vector_clusters, vector_codes, warc,
)
from freightlens.llm.vectors import decimal_digest
from freightlens.llm.vocabulary import tokenizer_path
from freightlens.session import run_folder
from freightlens.sources.store import stage
from freightlens.sources.tables import table_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
TOKEN_LIMIT = 512
WINDOW_TOKENS = 1024
SHINGLE_WORDS = 3
REVISIT_BYTES = 1000
SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_SHARE = Fraction(3, 2)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A corpus table as it is stored; the operators pick the columns they need."""
    return spark.read.parquet(table_path(base, name))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(table(spark, base, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Size and token count of every document, and which are over the limit."""
    return token_counts.token_counts(table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"), TOKEN_LIMIT)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document the one that stays of all with the same text, the newest (largest) id."""
    return exact_dedup.exact_duplicates(table(spark, base, "documents"), keep="largest")


def span_list(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts of the certain kinds, a digest of their spans, and all spans."""
    found = secret_scan.scan_secrets(table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_list("strong"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives, repeated payloads once, and list the records read back from them."""
    pages = table(spark, base, "pages")
    archives = run_folder(spark, "archives")
    warc.write_archives(warc.page_records(pages, "page_id", "url", "html"), archives, REVISIT_BYTES)
    id_type = pages.schema["page_id"].dataType
    records = stage(spark, warc.read_archives(spark, archives).drop("payload"), run_folder(spark, "archived_records"))
    return warc.verified_revisits(records).select(
        F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_rules.judge_quality(table(spark, base, "documents"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document and decode it again; digests of both show that nothing was lost."""
    file = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(table(spark, base, "documents"), file), file)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(table(spark, base, "documents"), SHINGLE_WORDS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack the tokens of all documents into training windows; one row per piece, its tokens as a checksum."""
    packed = packing.pack_documents(table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json"), WINDOW_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mixture of one and a half times the corpus takes from every document, and into which shards."""
    docs = table(spark, base, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(stage(spark, docs, run_folder(spark, "document_sizes")), SOURCE_WEIGHTS, MIXTURE_SHARE)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mixed.select("row.doc_id", "row.size", "source_size", "target", taken.alias("taken"), F.col("draws.shard").alias("shards"))


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding, its error, and the error summed over the embeddings with the same label."""
    found, codebooks = vector_codes.compress_vectors(table(spark, base, "embeddings"))
    codes = stage(spark, found.select("row.vec_id", "row.label", "code", "error"), run_folder(spark, "vector_codes"))
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(decimal_digest(codebooks)).alias("codebooks_sha256"))


def clustered_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding, with the squared distances summed over the cluster and over all, and a digest of the centroid."""
    found, centroids = vector_clusters.cluster_vectors(table(spark, base, "embeddings"))
    assigned = stage(spark, found.select("row.vec_id", "cluster", "distance"), run_folder(spark, "vector_clusters"))
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))
    clusters = [(i, inertia.get(i, 0), sum(inertia.values()), decimal_digest(centroid)) for i, centroid in enumerate(centroids)]
    return assigned.join(spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
