"""Reading the billing extracts with their declared schemas.

Columns are bound by name: whatever order a delivery uses, each declared
column is taken from the file column of the same name and cast to its
declared type.  A missing declared column is an error, so a changed extract
fails loudly instead of shifting values between columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilowatch import schemas
from kilowatch.functions.parsing import parse_number
from kilowatch.schemas import CLIENT_TABLE, INVOICE_TABLE


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, cast to their types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of ``data_dir`` (Parquet) read with its declared schema.

    The Parquet reader binds the declared columns to the file's columns by
    name, so no schema-inference pass over the file footers is needed.
    """
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_raw_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """As ``read_raw``, but first verify that the file has every declared column.

    Used by the ingest jobs, which must fail on a changed extract rather than
    read a missing column as NULL.
    """
    raw = spark.read.parquet(table_path(data_dir, name))
    return conform(raw, schemas.RAW_TABLES[name])


def read_clients(spark: SparkSession, data_dir: str,
                 datasets=schemas.DATASETS, checked: bool = False) -> DataFrame:
    """Client rows of the given datasets, tagged with ``dataset``.

    Test clients carry a null ``target``.  Rows are raw: repeated deliveries
    of a client are still present.
    """
    reader = read_raw_checked if checked else read_raw
    parts = []
    for ds in datasets:
        df = reader(spark, data_dir, CLIENT_TABLE[ds])
        if "target" not in df.columns:
            df = df.withColumn("target", F.lit(None).cast("double"))
        parts.append(df.select(F.lit(ds).alias("dataset"),
                               *[f.name for f in schemas.CLIENT_TRAIN.fields]))
    return _union(parts)


def read_invoices(spark: SparkSession, data_dir: str,
                  datasets=schemas.DATASETS, checked: bool = False) -> DataFrame:
    """Invoice rows of the given datasets, tagged with ``dataset``."""
    reader = read_raw_checked if checked else read_raw
    parts = [reader(spark, data_dir, INVOICE_TABLE[ds])
             .select(F.lit(ds).alias("dataset"), "*") for ds in datasets]
    return _union(parts)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "client_scores")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_previous_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.CLIENT_SCORES_PREVIOUS).parquet(table_path(data_dir, "client_scores_previous"))


# Text that marks a missing value in delimited extracts.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
               "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

# A whole number, which may carry a zero fraction as in 11.0.
WHOLE_NUMBER = r"^([+-]?[0-9]+)(?:\.0+)?\z"


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from a headed CSV extract, by name and as text.

    Missing-value tokens become NULL; other text is exact.  Quoted fields may
    hold line breaks, so one task reads a whole file: deliver large tables as
    folders of many files.
    """
    raw = spark.read.options(**EXACT_CSV, multiLine=True, mode="PERMISSIVE").csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks declared columns {missing}")
    return raw.select(*[F.when(~F.col(f.name).isin(NULL_TOKENS), F.col(f.name)).alias(f.name) for f in schema.fields])


def typed(text: str, kind: T.DataType) -> Column:
    """Column ``text`` as ``kind``; NULL where it cannot be converted."""
    if isinstance(kind, T.IntegralType):
        whole = F.regexp_extract(text, WHOLE_NUMBER, 1)
        return F.when(whole != "", whole.try_cast(kind))
    return F.col(text) if isinstance(kind, T.StringType) else parse_number(text)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV extract with the columns and types of ``schema``, bound by name."""
    text = read_csv_text(spark, path, schema)
    return text.select(*[typed(f.name, f.dataType).alias(f.name) for f in schema.fields])


def unconverted(text: DataFrame, schema: T.StructType) -> DataFrame:
    """How often each text of a number column of ``read_csv_text`` cannot be converted."""
    fields = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    failed = F.array_compact(F.array(*[
        F.when(F.col(f.name).isNotNull() & typed(f.name, f.dataType).isNull(),
               F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("value"))) for f in fields]))
    return (text.select(F.inline(failed)).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def replace_table(rows: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Write ``rows`` in place of the job's earlier table, and read them back, even if there are none."""
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(partition) if partition else writer).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


#: Keep text as it is: outer spaces, quotes, line breaks, and empty text apart from NULL.
EXACT_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def replace_submission(rows: DataFrame, path: str) -> DataFrame:
    """Write (client_id, target) as CSV in place of the job's earlier file, and read it back."""
    rows.write.mode("overwrite").options(**EXACT_CSV).csv(path)
    return (rows.sparkSession.read.schema("client_id string, target double")
            .options(**EXACT_CSV, multiLine=True, nullValue="\0").csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as headed CSV at ``path``; an existing path is an error."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**EXACT_CSV).csv(path)
