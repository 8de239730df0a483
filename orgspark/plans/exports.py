"""Exports of the staff directory and the audit, each written and read back with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orgspark.session import remove_folders, work_path
from orgspark.sinks import formats as X
from orgspark.sinks.text import as_text


def csv_round_trip(df: DataFrame, path: str, bom: bool = False) -> DataFrame:
    """Writes ``df`` as ';' CSV and returns it read back as text (NULL and '' both read as '')."""
    X.write_csv(df, path, bom=bom)
    return X.read_csv(df.sparkSession, path, X.text_schema(df.columns))


def json_round_trip(df: DataFrame, path: str, as_array: bool = False) -> DataFrame:
    """Writes ``df`` as JSON objects and returns them parsed back with ``df``'s schema."""
    X.write_json(df, path, as_array=as_array)
    return X.read_json(df.sparkSession, path, df.schema, as_array=as_array)


def xml_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as XML (with byte-order mark) and returns the elements read back as text."""
    X.write_xml(df, path, bom=True)
    return X.read_xml(df.sparkSession, path, df.columns)


def nested_json_round_trip(df: DataFrame, path: str, lists: list[str]) -> DataFrame:
    """Writes nested documents and returns them parsed back with ``df``'s schema."""
    X.write_nested_json(df, path, lists)
    return X.read_json(df.sparkSession, path, df.schema)


def _compare_text(df: DataFrame) -> DataFrame:
    return as_text(df, null="")


def export_round_trip(flat: DataFrame, nested: DataFrame, base: str | None = None) -> DataFrame:
    """Writes every format from the given rows and from an empty table of the same schema, reads
    each back, and counts rows written, rows read, and rows read back that differ from those
    written (both as text: NULL as '', booleans True/False, lists whole).

    The formats are checked one after the other. Their files stay under ``base``; without it, each
    format's files are removed once they are counted.
    """
    spark = flat.sparkSession
    results = []
    for input_name, f_rows, n_rows in (
        ("directory", flat, nested),
        ("empty", _empty_like(spark, flat.schema), _empty_like(spark, nested.schema)),
    ):
        for fmt in ("csv", "json", "xml", "nested_json"):
            path = f"{base}/{fmt}-{input_name}" if base else work_path(spark, f"{fmt}-{input_name}")
            if fmt == "csv":
                back, written = csv_round_trip(f_rows, path), _compare_text(f_rows)
            elif fmt == "json":
                back, written = _compare_text(json_round_trip(f_rows, path)), _compare_text(f_rows)
            elif fmt == "xml":
                back, written = xml_round_trip(f_rows, path), _compare_text(f_rows)
            else:
                back = _compare_text(nested_json_round_trip(n_rows, path, ["engagements"]))
                written = _compare_text(n_rows)
            results.append((fmt, input_name, *compare_rows(written, back).first()))
            if not base:
                remove_folders(spark, [path])
    return spark.createDataFrame(results, "format string, input string, rows_written bigint, rows_read bigint, mismatches bigint")


def compare_rows(written: DataFrame, back: DataFrame) -> DataFrame:
    """One row: rows written, rows read, and rows read that were not written, or not as often.

    Both tables hold text without NULLs. Rows meet by a digest of all their columns, so no text is exchanged.
    """

    def digests(df: DataFrame, read: int) -> DataFrame:
        row = F.to_json(F.array(*[F.col(f"`{c}`") for c in df.columns]))
        return df.select(F.unhex(F.md5(row)).alias("row"), F.lit(1 - read).alias("w"), F.lit(read).alias("r"))

    times = digests(written, 0).unionByName(digests(back, 1)).groupBy("row").agg(F.sum("w").alias("w"), F.sum("r").alias("r"))
    sums = {"rows_written": F.sum("w"), "rows_read": F.sum("r"), "mismatches": F.sum(F.greatest(F.col("r") - F.col("w"), F.lit(0)))}
    return times.agg(*[F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in sums.items()])


def _empty_like(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
