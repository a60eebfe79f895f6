"""The operators applied to a folder of tables, each to its whole table.

Every function takes ``(spark, folder)``; the folder holds one Parquet table for
each of ``documents``, ``pages``, ``labels``, ``conversations``, ``benchmark``
and ``embeddings``. Texts, spans and token ids are reduced to counts and hashes
here, so results are small and can be compared between runs. Vocabulary files
are found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, chat, decontaminate, language, lexical_search, line_dedup, merkle, neighbours, ngram_join, personal_data, token_store, toxicity, url_filter
from ledgerline.llm.tables import saved, ship_package, unused
from ledgerline.session import new_run_dir

URL_RULES = [
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]
#: How the byte-level vocabularies split a text before merging.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _made_from() -> Column:
    """The number of the document that a page was made from; the page's URL ends in it."""
    return F.try_to_number(F.regexp_extract(url_filter.url_path(F.col("url")), r"/([0-9]{1,18})(?:\.\w+)?/?$", 1), F.lit("9" * 18)).cast("long")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL.

    Labels reach a page through the document it was made from. A page is bad if
    that document is toxic or of low quality.
    """
    pages, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    bad = labels.select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    labelled = pages.select("url", _made_from().alias("made")).join(bad, F.col("made") == F.col("doc_id")).select("url", "bad")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.mine_url_rules(labelled))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that stand in ten documents or more; return each document's rest by its hash."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept, dropped = line_dedup.drop_shared_lines(docs.withColumn("n_lines", F.size(line_dedup.text_lines(F.col("text"))).cast("long")), line_dedup.shared_line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", F.col(dropped).alias("n_dropped"), _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def identified_documents(spark: SparkSession, folder: str, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with their language, by their text and by the markup and address of the page made from them, if any.

    The struct column that ``identify_languages`` adds has ``declared`` and ``host`` too.
    """
    pages = table(spark, folder, "pages").select("page_id", _made_from().alias("made"), language.declared_language(F.col("html")).alias("declared"), _host())
    made, seen = unused(docs, "_made"), unused(docs, "_page")
    first = pages.where("made is not null").groupBy(F.col("made").alias(made)).agg(F.min_by(F.struct("declared", "host"), "page_id").alias(seen))
    rows = docs.join(first, F.col("doc_id") == F.col(made), "left")
    declared, host = unused(docs, "_declared"), unused(docs, "_host")
    rows = rows.withColumns({declared: F.col(f"{seen}.declared"), host: F.col(f"{seen}.host")})
    named, found = language.identify_languages(rows, language.fit_triple_model(docs), declared=declared, host=host)
    return named.withColumn(found, F.col(found).withField("declared", F.col(declared)).withField("host", F.col(host))).select(*docs.columns, found), found


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by its text and its page."""
    named, found = identified_documents(spark, folder, table(spark, folder, "documents"))
    return named.select("doc_id", f"{found}.*")


def _host() -> Column:
    return F.nullif(url_filter.url_host(F.col("url")), F.lit("")).alias("host")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's language by its text, its markup and its address."""
    pages = table(spark, folder, "pages").select(
        "page_id", language.page_text(F.col("html")).alias("text"), language.declared_language(F.col("html")).alias("declared"),
        _host(),
    )
    model = language.fit_triple_model(table(spark, folder, "documents"))
    named, found = language.identify_languages(pages, model, declared="declared", host="host")
    return named.select("page_id", "host", "declared", F.col(f"{found}.lang").alias("lang"), f"{found}.confidence", f"{found}.text_lang")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word n-grams are 90 % the same."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"), size=3, percent=90).select("doc_id", "n_shingles", "component_id")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """The transcript of each conversation that no other one continues."""
    return chat.render_chats(chat.maximal_conversations(table(spark, folder, "conversations")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied from which benchmark items."""
    found = decontaminate.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.concat_ws(",", "items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and return what it holds for each, found by key where they have one."""
    path = new_run_dir(spark, "token-store")
    docs = table(spark, folder, "documents")
    token_store.write_token_store(docs, path, vocabulary("word_bpe_49k.json"), END_OF_TEXT)
    stored = token_store.find_documents(docs, path).union(token_store.read_token_store(spark, path, named=False))
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = personal_data.spans_text(F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE)))
    return found.select("doc_id", *map(count, personal_data.BASE), _sha256(base).alias("base_sha256"), personal_data.spans_text(F.col("spans")).alias("spans"))


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again and return hashes of both."""
    bpe = vocabulary("byte_bpe_multi_50k.tiktoken"), BYTE_BPE_PATTERN
    encoded = saved(byte_bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), *bpe), "token-ids")
    return byte_bpe.decode_ids(encoded, *bpe).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, among all vectors."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against a manifest of all; some are altered first, and their proofs must fail.

    A document is altered, by one more character in ``n_chars``, where 7 divides
    the checksum of its number.
    """
    docs = table(spark, folder, "documents")
    fields = lambda n_chars: [F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")]
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, merkle.row_digest(fields(F.col("n_chars") + 1)))
    rows = docs.select("doc_id", "lang", merkle.row_digest(fields(F.col("n_chars"))).alias("leaf"), altered.alias("altered"))
    manifest = merkle.build_manifest(rows, "leaf", group="lang", order="doc_id")
    proved, proof = merkle.prove_rows(manifest, manifest.leaves, "leaf")
    siblings = F.array_join(F.transform(f"{proof}.steps", lambda s: s["digest"]), "")
    folded = merkle.folded_root(F.coalesce("altered", "leaf"), F.col(f"{proof}.steps"))
    return proved.select("doc_id", "leaf", f"{proof}.subroot", f"{proof}.root", _sha256(siblings).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity. A third of the labels, chosen by ``doc_id``, is held out and never learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored, found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels").where(~held_out)))
    score = F.col(f"{found}.score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), f"{found}.offences")


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    index = saved(lexical_search.build_search_index(table(spark, folder, "documents")), "search-index")
    return lexical_search.search(index, table(spark, folder, "benchmark"), "item_id")
