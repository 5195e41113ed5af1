"""The text operators applied to a folder of tables: each query takes ``(spark, tables_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text), each a Parquet file or folder ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgrid.llm.decontaminate import find_benchmark_text
from crashgrid.llm.extraction import extract_main_text, learn_content_model
from crashgrid.llm.hamming import nearest_codes, sign_codes
from crashgrid.llm.language import identify_language, train_language_model
from crashgrid.llm.lexical import best_documents
from crashgrid.llm.neardup import link_near_duplicates
from crashgrid.llm.packing import byte_bpe_encoder, pack_documents
from crashgrid.llm.passages import remove_repeated_passages
from crashgrid.llm.prefixtrie import prefix_trie
from crashgrid.llm.sharding import interleave_shards
from crashgrid.llm.toxicity import grade_severity, train_severity_model
from crashgrid.llm.urlrules import ALLOW, BLOCK, SPAM_WORDS, judge_urls, site_rule, word_rule

#: Site rules of the crawl: hosts with their subdomains, and beginnings of paths.
SITE_RULES = (
    site_rule("com", "/", ALLOW),
    site_rule("example.com", "/en/", BLOCK),
    site_rule("www.example.com", "/en/", ALLOW),
    site_rule("net", "/es/", BLOCK),
    site_rule("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The quarter of documents that language models never learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is worth crawling, by site rules and then by spam words in its host.

    ``rule`` names the site rule that decided, if one did; ``pattern`` the deciding rule of either kind.
    """
    rules = [*SITE_RULES, *map(word_rule, SPAM_WORDS)]
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    site = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict", F.col("rule").alias("pattern"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and from how many items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", "benchmark_text.*")
    n_hit = F.aggregate("words", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("sign")),
                        lambda a, x: F.struct((a["sum"] + a["sign"] * x).alias("sum"), (-a["sign"]).alias("sign")))["sum"]
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.size("words") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document on a scale from 0 (harmless) to 3."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_severity_model(docs, read_table(spark, tables_dir, "labels"), grade_col="toxic", split_top=3)
    return grade_severity(docs, model).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024, one row per piece."""
    path = tokenizer_path()
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), lambda: byte_bpe_encoder(path))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, learn_content_model(pages))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it represents the group."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that it repeats from earlier documents."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows, by the signs of their embeddings, of every 20th row."""
    codes = sign_codes(read_table(spark, tables_dir, "embeddings"), "embedding").select("vec_id", "code")
    return nearest_codes(codes, codes.where("vec_id % 20 = 0"), k, "vec_id")


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefixes of conversations that begin like the first one of their five and go on with turns of their own."""
    turns = read_table(spark, tables_dir, "conversations")
    conv = F.col("conv_id")
    plan = turns.select("conv_id").where("conv_id is not null").distinct().select(
        conv.alias("conv"), (conv - conv % 5).alias("base"), (F.crc32(conv.cast("string").cast("binary")) % 9).alias("head")
    )
    return prefix_trie(turns, plan)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that lexically match each benchmark item best."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's place in shards that all have the sources in the same shares."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = interleave_shards(docs, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
