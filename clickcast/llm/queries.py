"""Corpus jobs over a tables folder: each reads its tables, applies one operator and reports per row.

Every job takes the session and the folder that holds ``documents``,
``pages``, ``benchmark``, ``labels`` or ``conversations`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.byte_bpe import Tokenizer
from clickcast.llm.chat_windows import chat_windows, read_turns, unescaped
from clickcast.llm.collocations import collocations
from clickcast.llm.contamination import benchmark_overlap
from clickcast.llm.main_text import fit_main_text, main_text
from clickcast.llm.near_duplicates import near_duplicate_groups
from clickcast.llm.personal_data import KINDS, personal_spans
from clickcast.llm.quality import fit_quality, quality_verdicts
from clickcast.llm.repeated_passages import repeated_passages
from clickcast.llm.rows import read_table
from clickcast.llm.sequence_packing import packed
from clickcast.llm.token_alignment import token_alignment
from clickcast.llm.toxicity import fit_toxicity, toxicity
from clickcast.llm.web_archive import capture_index, write_archives
from clickcast.session import scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
SEQUENCE_END = 2


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ranks_path() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return _vocabulary(RANKS_FILE)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share a passage of 50 or more words, with the shared word ranges and the group of documents they connect."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    rank = F.create_map(*[x for n, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(n))])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the plain identifiers, and all spans with the disguised ones."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", personal_spans(F.col("text")).alias("found")).select("doc_id", "found.*")
    number = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
        _listed(F.concat("plain", "disguised")).alias("spans"), F.size("disguised").cast("long").alias("n_disguised"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    text = main_text(F.col("html"), fit_main_text(pages), pages)
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted windows of each conversation say when they are read back.

    ``n_turns`` and ``turns_sha256`` cover every turn once, ``loss_chars`` and
    ``loss_sha256`` the text under the loss mask, ``formatted_chars`` all
    windows.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digested(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        close = lambda: (current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        for batch in batches:
            done = []
            for conv, text, new_from, targets, number in zip(batch["conv_id"], batch["text"], batch["new_from"], batch["targets"], batch["window"]):
                if state is None or conv != current:
                    if state is not None:
                        done.append(close())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text[new_from:]):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for target in targets:
                    said = unescaped(text[target["start"] : target["end"]])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            yield pd.DataFrame(done, columns=columns)
        if state is not None:
            yield pd.DataFrame([close()], columns=columns)

    windows = chat_windows(conversations).withColumn("conv_id", F.col("conv_id").cast("string"))  # they come together and in order
    found = windows.mapInPandas(digested, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast(id_type))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents")
    verdicts = quality_verdicts(documents, fit_quality(documents, read_table(spark, tables_dir, "labels")))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back through the merged capture index."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return capture_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents whose labels are kept for judging a model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and offending words of every document, learnt without the held-out labels."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels").filter(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model, documents).alias("toxicity"))
    return scored.select(
        "doc_id", "held_out", F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    tokenizer = Tokenizer(spark, ranks_path())
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", tokenizer.round_trip(F.col("text")).alias("both"))
    return encoded.select("doc_id", "both.*").select(
        "doc_id", F.expr("cast(length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1,024 tokens."""
    return packed(read_table(spark, tables_dir, "documents"), _vocabulary(BYTE_LEVEL_FILE), SEQUENCE_END, keep_ids=False)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its token pairs are."""
    found = token_alignment(read_table(spark, tables_dir, "documents"), _vocabulary(BYTE_LEVEL_FILE), _vocabulary(PIECES_FILE), digests=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents"))
