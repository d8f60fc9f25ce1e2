"""Input table definitions for a corpus."""

from pyspark.sql.types import LongType, StringType

from erario.schemas import struct_of
from erario.sources.inputs import InputTable

DOCUMENTS = InputTable(
    "documents",
    struct_of(
        {
            "doc_id": LongType(),
            **dict.fromkeys(("text", "lang", "source"), StringType()),
            "n_chars": LongType(),
        }
    ),
)
LABELS = InputTable(
    "labels", struct_of(dict.fromkeys(("doc_id", "quality", "toxic"), LongType()))
)
