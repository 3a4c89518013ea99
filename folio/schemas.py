"""Explicit schemas of the collection's inputs and outputs.

Schema inference is never used: it turns map keys into struct fields and drops
empty maps, so every reader takes one of these.
"""

from pyspark.sql import types as T

# One row of OCR quality metrics per ALTO page; every field is nullable.
METRIC_COLUMNS = [
    "character_count",
    "predicted_word_accuracy",
    "suspicious_character_count",
    "word_count",
    "suspicious_word_count",
    "width",
    "height",
    "xdpi",
    "ydpi",
]

METRICS = T.StructType(
    [T.StructField("file_name", T.StringType(), True)]
    + [
        T.StructField(
            name,
            T.FloatType() if name == "predicted_word_accuracy" else T.LongType(),
            True,
        )
        for name in METRIC_COLUMNS
    ]
)

# The analyst's CSV export of the metrics: a leading unnamed index column and
# the accuracy widened to double.
METRICS_EXPORT = T.StructType(
    [T.StructField("_c0", T.LongType(), True)]
    + [
        T.StructField(
            f.name,
            T.DoubleType() if f.name == "predicted_word_accuracy" else f.dataType,
            True,
        )
        for f in METRICS.fields
    ]
)

_NAMES = T.ArrayType(T.StringType())
_ROLES = T.MapType(T.StringType(), _NAMES)

# One nested record per catalogued book.
CATALOG = T.StructType(
    [
        T.StructField("identifier", T.StringType(), True),
        T.StructField("title", T.ArrayType(T.StringType()), True),
        T.StructField("authors", _ROLES, True),
        T.StructField("corporate", _ROLES, True),
        T.StructField("date", T.StringType(), True),
        T.StructField("datefield", T.StringType(), True),
        T.StructField("publisher", T.StringType(), True),
        T.StructField("edition", T.StringType(), True),
        T.StructField("place", T.StringType(), True),
        T.StructField("issuance", T.StringType(), True),
        T.StructField("shelfmarks", T.ArrayType(T.StringType()), True),
        T.StructField("flickr_url_to_book_images", T.StringType(), True),
        T.StructField("pdf", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField(
            "imgs",
            T.MapType(T.StringType(), T.MapType(T.StringType(), _NAMES)),
            True,
        ),
    ]
)

# A volume's pages in file order.
PAGE = T.StructType(
    [
        T.StructField("page", T.IntegerType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)
TEXT_LINES = T.ArrayType(PAGE)

# The stored volume record.
VOLUME_RECORD = T.StructType(
    [
        T.StructField("number", T.IntegerType(), True),
        T.StructField("text_lines", TEXT_LINES, True),
        T.StructField("identifier", T.StringType(), True),
    ]
)

# Raw inputs as listed from storage.
PAGE_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("content", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
    ]
)
VOLUME_FILES = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("content", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
    ]
)

# The corpus census, in column order.
REPORT_COLUMNS = [
    "total_files",
    "alto_files",
    "mets_files",
    "bl_newspaper_files",
    "other_files",
    "alto_without_settings",
    "malformed_files",
    "output_records",
]
