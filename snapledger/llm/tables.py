"""Corpus table definitions and the holdout split that is excluded from training."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from snapledger.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = InputTable("benchmark", "item_id bigint, text string")
EMBEDDINGS = InputTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)
PAGES = InputTable("pages", "page_id bigint, url string, html string")

_NUM_FOLDS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate that selects the 20% of documents held out for model evaluation."""
    return crc32(col(id_col).cast("string")) % _NUM_FOLDS == 0
