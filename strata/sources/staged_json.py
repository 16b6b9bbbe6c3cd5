"""Staged JSON files: once-per-file selection, document splitting and acceptance.

A staged file is a row (file_name, last_modified, content). The reader

1. keys each file by name and the MD5 of its content, keeping one copy of a
   repeated file at its earliest modification time;
2. removes one leading byte-order mark;
3. splits a top-level array into one document per element, otherwise treats
   the file as one document;
4. parses every document into a variant. Spark's JSON-to-variant parser
   rejects repeated keys, so a document that is valid JSON but fails to parse
   has a repeated key; a duplicate-tolerant parser (``from_json`` or
   ``json_object_keys``) tells the two cases apart only for the rare failures.

All steps are JVM expressions evaluated in the scan stage; the only shuffle is
the per-file de-duplication, which is partially aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import only_json_value, parse_json_strict, starts_json_array, strip_bom
from strata.operators.partitioning import by_key

INVALID_JSON = "invalid_json"
DUPLICATE_KEY = "duplicate_key"


def once_per_file(files: DataFrame) -> DataFrame:
    """One row per (file_name, content): earliest ``last_modified`` and the content's MD5."""
    keyed = files.select("file_name", "last_modified", "content", F.md5(F.col("content")).alias("file_md5"))
    # Partitioned by name and content hash: serves this de-duplication, spreads many versions of one
    # file name over tasks, and keeps the CPU-heavy parsing that follows on all cores.
    return by_key(keyed, "file_name", "file_md5").groupBy("file_name", "file_md5").agg(
        F.min("last_modified").alias("last_modified"), F.first("content").alias("content"))


def split_documents(files: DataFrame) -> DataFrame:
    """Explode files into units: a document, or the whole file when it is not valid JSON.

    Output: file_name, file_md5, last_modified, row_number (NULL for a file
    that is not valid JSON), doc (variant; NULL when rejected) and
    ``parse_error`` (``invalid_json``, ``duplicate_key`` or NULL).
    """
    text = strip_bom(F.col("content"))
    staged = once_per_file(files).select("file_name", "file_md5", "last_modified", text.alias("_text"))
    is_array = starts_json_array(F.col("_text"))
    whole = F.when(~is_array, parse_json_strict(F.col("_text")))
    elements = F.when(is_array, F.from_json(only_json_value(F.col("_text")), "array<string>"))
    # Elements come from the parsed array, which keeps every digit. Only where a repeated key spoils the whole array
    # is each element parsed from its own text.
    exact = F.when(is_array, F.try_variant_get(parse_json_strict(F.col("_text")), "$", "array<variant>"))
    units = staged.select("file_name", "file_md5", "last_modified", is_array.alias("_is_array"),
                          whole.alias("_whole"), elements.alias("_elements"), exact.alias("_exact"), "_text")
    object_invalid = F.col("_whole").isNull() & F.json_object_keys(only_json_value(F.col("_text"))).isNull()
    file_invalid = F.when(F.col("_is_array"), F.col("_elements").isNull()).otherwise(object_invalid)
    docs = F.when(file_invalid, F.array(F.struct(
        F.lit(None).cast("int").alias("row_number"), F.lit(None).cast("variant").alias("doc"),
        F.lit(INVALID_JSON).alias("parse_error"))))
    parsed = F.coalesce("_exact", F.transform("_elements", F.try_parse_json))
    docs = docs.when(F.col("_is_array"), F.transform(parsed, lambda v, i: F.struct(
        (i + 1).cast("int").alias("row_number"), v.alias("doc"),
        F.when(v.isNull(), F.lit(DUPLICATE_KEY)).alias("parse_error"))))
    docs = docs.otherwise(F.array(F.struct(
        F.lit(1).alias("row_number"), F.col("_whole").alias("doc"),
        F.when(F.col("_whole").isNull(), F.lit(DUPLICATE_KEY)).alias("parse_error"))))
    return units.select("file_name", "file_md5", "last_modified", F.inline(docs))
