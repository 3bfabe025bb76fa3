"""Jobs over a folder of tables, one per operator: each takes (spark, root) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.llm import alignment, archive, chat, filter_audit, grades
from offerscope.llm import main_text as extraction
from offerscope.llm import mixing, neighbours, pieces, repeats, rules, simhash, token_files
from offerscope.llm.storage import new_path
from offerscope.llm.vocabularies import ByteVocabulary, PieceVocabulary, vocabulary_path
from offerscope.llm.words import words
from offerscope.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = simhash.near_duplicates(_read(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them stand in earlier documents too, and a digest of the rest."""
    cut = repeats.remove_repeats(_read(spark, root, "documents").select("doc_id", "text"))
    return cut.select(
        "row.doc_id", (F.size(words(F.col("kept_text"))) + F.col("n_removed")).alias("n_words"), "n_removed",
        F.sha2(F.array_join(words(F.col("kept_text")), " "), 256).alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text they decode to."""
    model = pieces.default_model()
    ids = _read(spark, root, "documents").select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture takes from every document, with the sources weighted 5, 2, 1 and so on."""
    docs = _read(spark, root, "documents").select("doc_id", "source", "text")
    copies = mixing.mix(docs, mixing.cycled_weights(docs))
    taken = F.sum(F.when(F.col("shard").isNotNull(), F.col("words")).otherwise(0))
    return copies.groupBy("source_no", "document", F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target").agg(
        taken.alias("taken")).select("doc_id", "size", "source_size", "target", "taken")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbols and repetition of every document, and whether the quality rules keep it."""
    return rules.judge(_read(spark, root, "documents"))


def chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back: their turns and what a model learns from them."""
    formatted = chat.format_replies(chat.turn_replies(turns))
    back = formatted.select(
        F.col("tree").alias("conv_id"), chat.read_turns(F.col("conversation")).alias("turns"),
        F.array_join(chat.read_learned(F.col("conversation"), F.col("loss_mask")), "").alias("learned"),
        F.length("conversation").cast("long").alias("formatted_chars"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return neighbours.nearest(_read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read them back, and list each record's payload and what it revisits."""
    path = new_path(spark, "archive")
    archive.write_archive(_read(spark, root, "pages").select("page_id", "url", F.col("html").alias("payload")), path)
    return archive.read_archive(spark, path).where("is_last").select(
        archive.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        archive.page_of(F.col("refers_to")).alias("refers_to"))


def main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, without menus, adverts and other boilerplate."""
    pages = _read(spark, root, "pages").select("page_id", "url", extraction.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document (0 toxic, 1 poor, 2 good) and whether it is more likely good than not."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    rating = F.expr("case when toxic = 1 then 0 when toxic = 0 and quality in (0, 1) then quality + 1 end")
    model = grades.fit_on_ratings(docs, labels.select("doc_id", rating.cast("int").alias("grade")))
    return grades.grade(docs, model).select(
        "doc_id", "expected_grade", F.col("chances")[0].alias("p_not_toxic"), F.col("chances")[1].alias("p_good"),
        (F.col("chances")[1] >= 0.5).alias("kept"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common its token pairs are elsewhere."""
    a, b = ByteVocabulary(vocabulary_path("byte_bpe_50k.json")), PieceVocabulary(vocabulary_path("piece_bpe_32k.model"))
    return alignment.align(_read(spark, root, "documents"), a, b)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove in every order that they can run in, by language, with their Shapley values."""
    failed = filter_audit.failed_sets(_read(spark, root, "documents"), _read(spark, root, "labels"))
    return filter_audit.audit(failed, "ABCDE")


def token_corpus(spark: SparkSession, root: str, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to binary files, read them back, and list where each document stands."""
    path, vocabulary = new_path(spark, "tokens"), ByteVocabulary(vocabulary_path("byte_bpe_50k.json"))
    token_files.write_tokens(_read(spark, root, "documents"), lambda text: vocabulary.encode(text, special=True), path, end_id)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
