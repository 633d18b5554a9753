"""Reader for mask lists (SQL LIKE patterns) stored as comma-separated text files.

A file's list name and encoding come from one of two places:

* its name: ``list1.txt`` is UTF-8, and ``list1.windows-1251.txt`` is windows-1251;
* its partition directories: ``param_name=list1/file_charset=windows-1251/vehicles.txt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    decode,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    transform,
    translate,
    url_decode,
    when,
)

WINDOWS_CYRILLIC = "windows-1251"

_WHITESPACE = " \t\r\n"
_HIGH_BYTES = bytes(range(0x80, 0x100))


def decode_text(content: Column, charset: Column) -> Column:
    """Bytes as text, in windows-1251 if the charset says so and in UTF-8 otherwise.

    Spark decodes windows-1251 only under a legacy session setting. Reading each byte as one
    character and translating the upper half gives the same text in any session.
    """
    cyrillic_text = translate(
        decode(content, "ISO-8859-1"),
        _HIGH_BYTES.decode("iso-8859-1"),
        _HIGH_BYTES.decode(WINDOWS_CYRILLIC, errors="replace"),
    )
    utf8_text = regexp_replace(
        make_valid_utf8(content.cast("string")), r"\A\x{FEFF}", ""
    )
    return when(charset == WINDOWS_CYRILLIC, cyrillic_text).otherwise(utf8_text)


def read_mask_files(spark: SparkSession, mask_dir: str) -> DataFrame:
    """Recursively read all files in a directory and parse them with ``parse_mask_entries``."""
    base_name = substring_index("path", "/", -1)
    name_parts = split(base_name, r"\.")
    mask_files = spark.read.load(
        mask_dir, format="binaryFile", recursiveFileLookup=True
    ).select(
        coalesce(_partition_value_from_path("file_name"), base_name).alias("file_name"),
        coalesce(_partition_value_from_path("param_name"), name_parts[0]).alias(
            "param_name"
        ),
        coalesce(_partition_value_from_path("file_charset"), get(name_parts, 1)).alias(
            "file_charset"
        ),
        col("content").alias("file_bytes"),
    )
    return parse_mask_entries(mask_files)


def parse_mask_entries(mask_files: DataFrame) -> DataFrame:
    """Parse binary file contents into a parameter table with one row per mask, tagged by list.

    Entries are trimmed and empty ones are dropped. No other cleaning is applied, and duplicates
    are kept. ``entry_no`` is the one-based position among a file's remaining entries.
    """
    text = decode_text(col("file_bytes"), col("file_charset"))
    entries = transform(split(text, ","), lambda entry: btrim(entry, lit(_WHITESPACE)))
    exploded = posexplode(array_remove(entries, "")).alias("index", "param_value")
    return mask_files.select("file_name", "param_name", exploded).select(
        "file_name", (col("index") + 1).alias("entry_no"), "param_name", "param_value"
    )


def _partition_value_from_path(key: str) -> Column:
    encoded_value = regexp_substr("path", lit(f"(?<=/{key}=)[^/]+"))
    return url_decode(replace(encoded_value, lit("+"), lit("%2B")))
