"""Lossless CSV reads and writes.

In string columns, line breaks, NUL, the byte-order mark and the percent sign are percent-encoded as in a
URL, and NULL is written as `%N`. Every record is therefore one line, so large files can be read in
parallel and a corrupt record cannot affect the ones after it.
"""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.sources.schemas import TableSchema
from lotline.sources.scratch import materialize

_ESCAPE_SEQUENCES = [
    (character, quote(character)) for character in "%\n\r\0\N{BYTE ORDER MARK}"
]
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "%N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write the DataFrame to a new directory of CSV files, each with a header."""
    _replace_in_string_columns(df, _ESCAPE_SEQUENCES).write.options(**_CSV_OPTIONS).csv(
        folder
    )


def read_csv(
    spark: SparkSession, folder: str, table: TableSchema
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that match the table's schema, and the raw `record` of each corrupt line.

    The read fails if a header's column names do not match the schema.
    """
    reader = spark.read.schema(f"{table.ddl}, record string").options(**_CSV_OPTIONS)
    parsed_df = materialize(
        reader.csv(folder, columnNameOfCorruptRecord="record", enforceSchema=False)
    )
    unescape_pairs = [
        (encoded, character) for character, encoded in reversed(_ESCAPE_SEQUENCES)
    ]
    valid_df = _replace_in_string_columns(
        parsed_df.filter("record IS NULL").drop("record"), unescape_pairs
    )
    return valid_df, parsed_df.select("record").dropna()


def _replace_in_string_columns(
    df: DataFrame, replacements: list[tuple[str, str]]
) -> DataFrame:
    def apply_replacements(column: Column) -> Column:
        for old, new in replacements:
            column = F.replace(column, F.lit(old), F.lit(new))
        return column

    return df.withColumns(
        {
            name: apply_replacements(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
