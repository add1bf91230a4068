"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Every stage takes (spark, docs, sf_dir), processes all input rows, and handles null and empty
text, duplicate rows, empty input and extra columns. All but the last return the columns of
`docs`. `sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from snapledger.llm import jobs, pieces
from snapledger.llm.decontamination import drop_contaminated
from snapledger.llm.pii import redact, standard_detector
from snapledger.llm.simhash import drop_near_duplicates
from snapledger.llm.tables import BENCHMARK, DOCUMENTS
from snapledger.llm.toxicity import drop_toxic
from snapledger.workspace import write_intermediate


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keeps null and empty text and does not deduplicate."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Keeps null and empty text."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`, which is null for null text."""
    redacted = redact(docs, standard_detector(spark))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip`. IDs are null or empty when the text is."""
    return pieces.encode(docs, pieces.load_vocabulary(), jobs.MERGE_DROPOUT)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("personal_data", redact_personal_data),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = DOCUMENTS.read_spread(spark, sf_dir, "doc_id")
    previous_output = None
    for _, stage in STAGES:
        output = write_intermediate(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs, previous_output = output.rows, output
    return docs
