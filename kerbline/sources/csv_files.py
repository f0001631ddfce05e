"""Readers and writers for violation records in CSV files.

There are two readers. `read_violations_csv` is for trusted extracts: it matches columns by name and supports
multiline quoted values. `read_export_lines` with `parse_export_lines` is for raw exports: it parses each
line independently, so a truncated line cannot corrupt the next one and large files remain splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from kerbline.operators.ordering import with_row_number
from kerbline.sources.schemas import EXPORT_FIELDS, RECORD_FIELDS, ddl

# Strings that are parsed as null.
MISSING_VALUES = ("", "NULL", "null", "NA", "N/A", "NaN", "None")

HEADER = ",".join(EXPORT_FIELDS)

# A large export may arrive as multiple part files in a folder named `export=<file name>.parts`.
PARTS_FOLDER_KEY = "export"
PARTS_FOLDER_SUFFIX = ".parts"

_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(EXPORT_FIELDS) - 1}}}\z"
)

# Validate before casting: Spark also accepts values such as `Infinity` and `12.9d`.
_NUMBER_PATTERNS = {
    "bigint": r"\A\s*+[+-]?\d++\s*+\z",
    "double": r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z",
}


def write_violations_csv(records: DataFrame, path: str) -> None:
    """Write records to a new folder as CSV with headers. The output round-trips through `read_violations_csv`."""
    records.write.options(header=True, **_DIALECT).csv(path)


def read_violations_csv(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read typed records from a CSV file with a header, or from a folder of files with the same header.

    Columns are matched by name and extra columns are ignored. If `record_id` is missing, ids are assigned in
    file order. Large files are parsed in parallel unless they contain multiline values, which prevent Spark from
    splitting them. If `multiline` is not given, it is detected by scanning for lines with unbalanced quotes.
    """
    if multiline is None:
        has_unbalanced_quotes = (
            """(length(value) - length(replace(value, '"'))) % 2 = 1"""
        )
        multiline = not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
    options = {
        "header": True,
        "multiLine": multiline,
        "enforceSchema": False,
        **_DIALECT,
    }
    header = spark.read.options(**options).csv(path).columns or list(EXPORT_FIELDS)
    if missing_columns := RECORD_FIELDS.keys() - {"record_id", *header}:
        raise ValueError(f"{path} lacks the columns {sorted(missing_columns)}")
    string_schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = spark.read.options(**options).schema(string_schema).csv(path)
    if "record_id" not in header:
        raw_df = _assign_record_ids(raw_df)
    return raw_df.select(
        *(
            _cast_field(F.col(name), dtype).alias(name)
            for name, dtype in RECORD_FIELDS.items()
        )
    )


def read_export_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read every line under `folder` as (file_name, line_text), using `spark.read` or `spark.readStream`.

    Lines end with LF or CRLF. Any other carriage return is kept as data.
    """
    lines = reader.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    parent = F.expr("split_part(_metadata.file_path, '/', -2)")
    prefix = f"{PARTS_FOLDER_KEY}="
    is_part = parent.startswith(prefix) & parent.endswith(PARTS_FOLDER_SUFFIX)
    export_name = F.substring(
        parent, len(prefix) + 1, F.length(parent) - len(prefix + PARTS_FOLDER_SUFFIX)
    )
    # Spark URL-encodes paths. Parts folder names were also escaped on write, so they are decoded twice.
    file_name = _percent_decode(
        F.when(is_part, _percent_decode(export_name)).otherwise(
            F.col("_metadata.file_name")
        )
    )
    line_text = F.expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
    )
    return lines.select(file_name.alias("file_name"), line_text)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed records, skipping empty lines and headers. Malformed lines keep their `line_text`.

    A line is malformed if it has the wrong number of fields, an unclosed quote, or an id that is not a 64-bit
    integer. `record_id` is null if and only if the line is malformed.
    """
    text = F.col("line_text")
    string_schema = ddl(dict.fromkeys(EXPORT_FIELDS, "string"))
    fields_df = lines.filter(~text.isin("", HEADER)).withColumn(
        "fields",
        F.when(text.rlike(_RECORD_PATTERN), F.from_csv(text, string_schema, _DIALECT)),
    )
    typed_columns = (
        _cast_field(F.col(f"fields.{name}"), dtype).alias(name)
        for name, dtype in RECORD_FIELDS.items()
    )
    parsed_df = fields_df.select("file_name", "line_text", *typed_columns)
    return parsed_df.withColumn(
        "line_text", F.expr("if(record_id IS NULL, line_text, NULL)")
    )


def well_formed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records with their source file name."""
    return parsed_df.filter("record_id IS NOT NULL").select("file_name", *RECORD_FIELDS)


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine with their source file name."""
    return parsed_df.filter("record_id IS NULL").select("file_name", "line_text")


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.when(~text.isin(*MISSING_VALUES), text)
    return F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text).try_cast(data_type)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _assign_record_ids(df: DataFrame) -> DataFrame:
    # The generated id increases within a split, but Spark does not guarantee the order of splits.
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    numbered_df = with_row_number(
        df.withColumn("place_in_files", sort_key), ["place_in_files"], "record_id"
    )
    return numbered_df.withColumn("record_id", F.col("record_id").cast("string"))
