"""Jobs that run the operators on the corpus tables in an input directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col

from snapledger.llm import pieces
from snapledger.llm.cross_entropy import cross_entropy_difference
from snapledger.llm.decontamination import contamination_report
from snapledger.llm.embeddings import link_near_duplicates
from snapledger.llm.language import fit_language_model, identify_languages
from snapledger.llm.pii import detect_pii, span_digest, standard_detector
from snapledger.llm.simhash import find_near_duplicate_groups
from snapledger.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, held_out
from snapledger.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from snapledger.workspace import materialize

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.93
MERGE_DROPOUT = 0.1

# Broadcast up to this many ids to avoid shuffling the document text.
_MAX_BROADCAST_IDS = 2_000_000


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the model on the training split. Non-toxic labels are used only to estimate the prior."""
    labels = LABELS.read(spark, data_dir).filter(~held_out())
    (prior,) = labels.agg(avg((col("toxic") == 1).cast("int"))).first()
    docs = DOCUMENTS.read(spark, data_dir).filter(~held_out())
    return fit_toxicity_model(docs, labels.filter("toxic = 1"), prior or 0.0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector's near-duplicate count and group among vectors with the same label."""
    return link_near_duplicates(EMBEDDINGS.read(spark, data_dir), MIN_COSINE)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, and which item it overlaps most."""
    return contamination_report(
        _read_documents(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in every document."""
    detections = detect_pii(_read_documents(spark, data_dir), standard_detector(spark))
    return detections.select("doc_id", *span_digest(col("spans")))


def dropout_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every document with merge dropout and check that the ids decode back to its text."""
    encoded = pieces.encode(
        _read_documents(spark, data_dir), pieces.load_vocabulary(), MERGE_DROPOUT
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus."""
    quality_labels = (
        LABELS.read(spark, data_dir).filter("quality = 1").select("doc_id", "quality")
    )
    high_quality = materialize(quality_labels.distinct())
    if high_quality.count() <= _MAX_BROADCAST_IDS:
        high_quality = broadcast(high_quality)
    docs = DOCUMENTS.read(spark, data_dir).join(high_quality, "doc_id", "left")
    return cross_entropy_difference(docs, col("quality") == 1)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document using a model fitted on the training split."""
    model = fit_language_model(DOCUMENTS.read(spark, data_dir).filter(~held_out()))
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read_spread(spark, data_dir, "doc_id").select("doc_id", "text")
