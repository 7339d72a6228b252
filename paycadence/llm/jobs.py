"""One job per corpus operator over a folder of tables: (spark, folder) to a table of results by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycadence.llm import hosts, languages, leaks, lines, mixing, neighbours, repeats, scoring, simhash, warc
from paycadence.llm.collocations import mine_collocations
from paycadence.llm.common import table


def sha256_of(column: str) -> Column:
    return F.sha2(F.coalesce(F.col(column), F.lit("")).cast("binary"), 256)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses to earlier documents, and the digest of what is left."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", sha256_of("text").alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest document id of its group of near copies."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


#: Rules for urls by host and path prefix.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by the longest fitting rule or else by the reputation of its host."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = hosts.judge_urls(pages, table(spark, folder, "labels"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_error")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    rows, quotas = mixing.mix_sources(docs, F.array("source"))
    targets = quotas.withColumnRenamed("source", "_source")
    return rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_part(parts: int) -> Column:
    """A document's part, from 0 to parts - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.learn_languages(docs.where(document_part(4) != 2))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", (document_part(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, whole or slightly changed, with the place of each."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each text is to a language model and to word frequencies, learned from four fifths of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = scoring.score_texts(docs, document_part(5) != 1)
    return scores.select("doc_id", (document_part(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back: size and digest of each payload, and which page it repeats."""
    index = warc.write_archives(table(spark, folder, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of 200 bytes or more that stands elsewhere too, and the digest of the rest."""
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_collocations(table(spark, folder, "documents").select("lang", "text"))
