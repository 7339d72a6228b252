"""Raw sources with their declared schemas.

Sources are read with an explicit schema, never inferred, so a drifted file
fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("SK_ID_CURR", T.LongType()),
        T.StructField("SK_ID_PREV", T.LongType()),
        T.StructField("NUM_INSTALMENT_VERSION", T.DoubleType()),
        T.StructField("NUM_INSTALMENT_NUMBER", T.IntegerType()),
        T.StructField("DAYS_INSTALMENT", T.DoubleType()),
        T.StructField("DAYS_ENTRY_PAYMENT", T.DoubleType()),
        T.StructField("AMT_INSTALMENT", T.DoubleType()),
        T.StructField("AMT_PAYMENT", T.DoubleType()),
    ]
)

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in [
            ("SK_ID_CURR", _L), ("TARGET", _I), ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S),
            ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S), ("CNT_CHILDREN", _I), ("AMT_INCOME_TOTAL", _D),
            ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D), ("AMT_GOODS_PRICE", _D), ("NAME_TYPE_SUITE", _S),
            ("NAME_INCOME_TYPE", _S), ("NAME_EDUCATION_TYPE", _S), ("NAME_FAMILY_STATUS", _S),
            ("NAME_HOUSING_TYPE", _S), ("REGION_POPULATION_RELATIVE", _D), ("DAYS_BIRTH", _L),
            ("DAYS_EMPLOYED", _L), ("OWN_CAR_AGE", _D), ("FLAG_MOBIL", _I), ("FLAG_EMP_PHONE", _I),
            ("FLAG_WORK_PHONE", _I), ("FLAG_CONT_MOBILE", _I), ("FLAG_PHONE", _I), ("FLAG_EMAIL", _I),
            ("OCCUPATION_TYPE", _S), ("CNT_FAM_MEMBERS", _D), ("REGION_RATING_CLIENT", _I),
            ("REGION_RATING_CLIENT_W_CITY", _I), ("WEEKDAY_APPR_PROCESS_START", _S),
            ("HOUR_APPR_PROCESS_START", _I), ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D),
            ("OBS_30_CNT_SOCIAL_CIRCLE", _D), ("DEF_30_CNT_SOCIAL_CIRCLE", _D),
            ("OBS_60_CNT_SOCIAL_CIRCLE", _D), ("DEF_60_CNT_SOCIAL_CIRCLE", _D), ("DAYS_LAST_PHONE_CHANGE", _D),
            ("AMT_REQ_CREDIT_BUREAU_HOUR", _D), ("AMT_REQ_CREDIT_BUREAU_DAY", _D),
            ("AMT_REQ_CREDIT_BUREAU_WEEK", _D), ("AMT_REQ_CREDIT_BUREAU_MON", _D),
            ("AMT_REQ_CREDIT_BUREAU_QRT", _D), ("AMT_REQ_CREDIT_BUREAU_YEAR", _D),
        ]
    ]
)

INVOICES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", T.LongType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("method", T.StringType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payer_note", T.StringType()),
    ]
)

SENT_REMINDERS_SCHEMA = T.StructType(
    [
        T.StructField("send_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

PAYER_NOTES_SCHEMA = T.StructType(
    [
        T.StructField("note_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "instalment_payments": PAYMENTS_SCHEMA,
    "applicants": REGISTRY_SCHEMA,
    "open_invoices": INVOICES_SCHEMA,
    "payment_postings": POSTINGS_SCHEMA,
    "sent_reminders": SENT_REMINDERS_SCHEMA,
    "payer_notes": PAYER_NOTES_SCHEMA,
}


class MissingSourceError(FileNotFoundError):
    """A required source table does not exist."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


class SchemaDriftError(ValueError):
    """A stored table doesn't have the columns and types that are declared for it."""


def check_stored_schema(stored: T.StructType, declared: T.StructType, path: str) -> None:
    """Fail if a column is missing, extra or of another type; timestamps with and without zone count as one type."""
    kinds = lambda schema: {f.name: f.dataType.simpleString().replace("timestamp_ntz", "timestamp") for f in schema.fields}
    have, want = kinds(stored), kinds(declared)
    if have != want:
        changed = sorted(c for c in have.keys() & want.keys() if have[c] != want[c])
        raise SchemaDriftError(f"{path}: missing columns {sorted(want.keys() - have)}, unexpected columns {sorted(have.keys() - want)}, other types {changed}")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet table; a declared schema must be the stored one."""
    if not path_exists(spark, path):
        raise MissingSourceError(f"source table not found: {path}")
    reader = spark.read
    if schema is not None:
        check_stored_schema(reader.parquet(path).schema, schema, path)
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the raw sources, by name, from a folder holding <name>.parquet files."""
    return read_table(spark, table_path(base_dir, name), SCHEMAS.get(name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a delimited text export exactly as written.

    The file has a header line naming the schema's columns in order; an empty
    field is null, a quoted empty field is empty text, and quotes within text
    are doubled. Another header, or a value that doesn't fit its column's
    type, raises when the rows are read. Text may hold line breaks, so a file
    with text columns is read by one task: export large tables as a folder of
    several files.
    """
    if not path_exists(spark, path):
        raise MissingSourceError(f"source file not found: {path}")
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    return (
        spark.read.schema(schema)
        .options(header=True, sep=sep, mode="FAILFAST", enforceSchema=False, multiLine=has_text, lineSep="\n", escape='"')
        .option("nullValue", "\u0001")  # any text that no field holds, or a quoted empty field would read as null
        .csv(path)
    )


class Sources:
    """Lazily scanned raw tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def payments(self) -> DataFrame:
        return read_source(self.spark, self.base_dir, "instalment_payments")

    def registry(self) -> DataFrame:
        return read_source(self.spark, self.base_dir, "applicants")

    def invoices(self) -> DataFrame:
        return read_source(self.spark, self.base_dir, "open_invoices")

    def postings(self) -> DataFrame:
        return read_source(self.spark, self.base_dir, "payment_postings")

    def sent_reminders(self) -> DataFrame:
        return read_source(self.spark, self.base_dir, "sent_reminders")

    def payer_notes(self) -> DataFrame:
        return read_source(self.spark, self.base_dir, "payer_notes")
