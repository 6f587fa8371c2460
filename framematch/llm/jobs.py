"""Jobs that run the corpus operators on a data directory containing the ``documents`` and ``labels`` tables.

``documents`` has ``doc_id``, ``text`` and ``source``. ``labels`` has ``doc_id``, ``quality`` and
``toxic`` for a subset of the documents. Training jobs hold out one fifth of the ids for evaluation.
Tokenization jobs report checksums of the token ids so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framematch.llm import byte_bpe
from framematch.llm.corpus import bloom_prefilter, select_texts
from framematch.llm.exact_dedup import mark_exact_duplicates
from framematch.llm.importance import fit_log_ratios, importance_sample
from framematch.llm.jaccard_join import jaccard_join
from framematch.llm.language_model import fit_language_model, score_texts
from framematch.llm.packing import pack_sequences
from framematch.llm.passages import find_repeated_passages
from framematch.llm.quality_rules import evaluate_host_quality
from framematch.llm.token_files import read_documents, write_token_files
from framematch.llm.tokens import ID_TYPE, Tokenizer, tokenizer_file
from framematch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from framematch.operators.joins import join_lookup
from framematch.workspace import resolve_output_folder

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"
FILE_END_ID, PACKING_END_ID = 2, 1
LABEL_TEST_FOLD, TEXT_TEST_FOLD = 0, 1


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the training labels in ``data_dir``."""
    return fit_toxicity(
        load_documents(spark, data_dir), _training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out."""
    scores = score_toxicity(
        load_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _in_fold(LABEL_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a trigram model, save it as ``language_model``, and return each document's log10 probability."""
    texts = select_texts(load_documents(spark, data_dir))
    path = f"{resolve_output_folder(spark, output)}/language_model"
    held_out = _in_fold(TEXT_TEST_FOLD)
    fit_language_model(texts.filter(~held_out), path)
    scores = score_texts(texts, path)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the tokenized corpus as Arrow files under ``tokens``, and read back each document's offset and checksum."""
    path = f"{resolve_output_folder(spark, output)}/tokens"
    tokenizer = Tokenizer.from_file(
        tokenizer_file(TOKENIZER, tokenizer_dir), FILE_END_ID
    )
    write_token_files(load_documents(spark, data_dir), path, tokenizer)
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens."""
    return pack_sequences(
        docs,
        Tokenizer.from_file(tokenizer_file(TOKENIZER, tokenizer_dir), PACKING_END_ID),
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with its token ``ids`` and their checksum."""
    id_bytes = ID_TYPE.itemsize
    segments = sequences.select("sequence_id", "ids", F.inline("pieces"))
    ids = F.substring(
        "ids",
        (F.col("offset") * id_bytes + 1).cast("int"),
        (F.col("length") * id_bytes).cast("int"),
    )
    with_checksum = segments.withColumn("ids", ids).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return with_checksum.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return the position of each document segment."""
    return explode_segments(
        training_sequences(load_documents(spark, data_dir), tokenizer_dir)
    ).drop("ids")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document using a BPE ranks file; return digests of the token ids and decoded text."""
    model = byte_bpe.build_sentencepiece_model(
        byte_bpe.read_ranks(tokenizer_file(RANKS, tokenizer_dir))
    )
    return byte_bpe.round_trip(load_documents(spark, data_dir), model).select(
        "doc_id",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return jaccard_join(load_documents(spark, data_dir)).drop("digest")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus toward documents labelled high quality, using the positive label rate as the sample fraction.

    If there are no labels, all documents are kept.
    """
    texts = select_texts(load_documents(spark, data_dir))
    labels = _training_labels(spark, data_dir)
    positive_ids = labels.filter("quality = 1").select(F.col("doc_id").cast("long"))
    target = join_lookup(
        bloom_prefilter(texts, positive_ids, "doc_id"),
        positive_ids,
        ["doc_id"],
        "left_semi",
    )
    sample_fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return importance_sample(
        texts, fit_log_ratios(target, texts), round(sample_fraction * texts.count())
    )


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and its source's failure rate."""
    return evaluate_host_quality(load_documents(spark, data_dir), F.col("source"))


def passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that appear in an earlier document; return the remaining text and the removed spans."""
    return find_repeated_passages(load_documents(spark, data_dir))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    texts = select_texts(load_documents(spark, data_dir))
    return mark_exact_duplicates(texts, text_sha256=F.sha2("text", 256)).drop("digest")


def _in_fold(fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_in_fold(LABEL_TEST_FOLD)
    )
