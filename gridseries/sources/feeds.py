"""Readers and declared schemas for the raw input feeds."""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.sql import quote
from gridseries.functions.times import is_malformed
from gridseries.operators.columns import (
    SchemaError,
    with_derived_columns,
    require_columns,
)
from gridseries.session import tune_for_wide_tables
from gridseries.sources.csv_files import (
    CSV_DIALECT,
    UNNAMED_INDEX,
    as_file_rows,
    read_uniform_csv,
)
from gridseries.sources.files import SharedPath

_RESPONSES_SCHEMA = (
    "response_id bigint, area_id bigint, fetched_at timestamp_ntz, body string"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Feeds may have additional columns; site_readings has dozens, which are selected by name pattern.
SCHEMAS = {
    "freq_samples": "area_id bigint, dtm timestamp_ntz, f double",
    "freq_responses": _RESPONSES_SCHEMA,
    "auction_responses": _RESPONSES_SCHEMA,
    "site_readings": """
        reading_id bigint, site_id bigint, area_id bigint, unit_name string, dataset string,
        utc_settlement_datetime string, battery_output double""",
    "auction_results": """
        result_id bigint, area_id bigint, service string, delivery_start string, delivery_end string,
        cleared_volume double, clearing_price double""",
    "day_ahead_prices": "price_id bigint, area_id bigint, date_time string, price_text string",
    "unit_generation": "area_id bigint, batch_date date, local_datetime string, unit_name string, quantity string",
    "tender_bids": """
        tender_ref string, status string, company_name string, unit_name string,
        start_date string, end_date string, weekday_from int, weekday_to int,
        saturday_from int, saturday_to int, sunday_from int, sunday_to int, availability_fee string,
        primary_02_mw double, primary_05_mw double, primary_08_mw double, secondary_02_mw double,
        secondary_05_mw double, high_02_mw double, high_05_mw double, file_name string""",
    "tender_files": "file_id bigint, file_name string, content binary",
    "dc_awards": """
        unit_name string, company string, area_id bigint, service string,
        delivery_start timestamp_ntz, delivery_end timestamp_ntz, cleared_volume double""",
    "public_holidays": "holiday_date date",
}

# Source types that can be safely cast to each declared type.
_CASTABLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
}


def locate_feed(
    spark: SparkSession, data_dir: str, feed: str
) -> tuple[SharedPath, str]:
    """Return a feed's path and the file format implied by its name.

    A feed is stored as ``<feed>.parquet`` or ``<feed>.csv``. Tender reports may also be stored in
    their original published form in a ``tender_files`` directory.
    """
    fallback = (
        (feed, "binaryFile") if feed == "tender_files" else (f"{feed}.csv", "csv")
    )
    for name, file_format in ((f"{feed}.parquet", "parquet"), fallback):
        path = SharedPath(spark, f"{str(data_dir).rstrip('/')}/{name}")
        if path.exists():
            return path, file_format
    raise FileNotFoundError(
        f"{data_dir} holds neither {feed}.parquet nor {fallback[0]}"
    )


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed and validate it against its declared schema."""
    path, file_format = locate_feed(spark, data_dir, feed)
    return _conform_to_feed(_scan(spark, path, file_format, feed), file_format, feed)


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    files_per_batch: int,
    measure_cols: Sequence[str] = (),
) -> DataFrame:
    """Read a feed as a file stream. The source directory may initially be empty.

    The stream has the feed's declared columns plus any ``measure_cols``, which are read as doubles.
    """
    tune_for_wide_tables(spark)
    path, file_format = locate_feed(spark, data_dir, feed)
    column_types = _feed_column_types(feed) | dict.fromkeys(measure_cols, "double")
    schema = (
        _csv_schema(spark, path, column_types)
        if file_format == "csv"
        else _to_ddl_schema(column_types)
    )
    reader = spark.readStream.format(file_format).schema(
        _BINARY_FILE_SCHEMA if file_format == "binaryFile" else schema
    )
    # File streams require a directory or a glob, so wrap a single file name in a glob that matches only it.
    parent_dir, _, name = str(path).rpartition("/")
    source = f"{parent_dir}/{{{name}}}" if path.is_file() else str(path)
    # A header that does not match the schema fails the stream, unless it starts with an unnamed index column.
    options = CSV_DIALECT | {
        "maxFilesPerTrigger": files_per_batch,
        "enforceSchema": quote(UNNAMED_INDEX) in schema,
    }
    return _conform_to_feed(reader.load(source, **options), file_format, feed)


def conform_to_schema(df: DataFrame, feed: str) -> DataFrame:
    """Cast columns to the feed's declared types, or raise ``SchemaError`` listing the invalid columns."""
    expected_types = _feed_column_types(feed)
    actual_types = dict(require_columns(df, expected_types, feed).dtypes)
    mismatched = {
        name: dtype
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    }
    errors = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in mismatched.items()
        if actual_types[name] not in _CASTABLE_TYPES.get(dtype, ())
    ]
    if errors:
        raise SchemaError(f"in {feed}, {'; '.join(errors)}")
    return (
        with_derived_columns(
            df,
            {
                name: f"cast({quote(name)} AS {dtype})"
                for name, dtype in mismatched.items()
            },
        )
        if mismatched
        else df
    )


def require_parsable_times(
    df: DataFrame, feed: str, raw_expr: str, parsed_expr: str
) -> None:
    """Raise ``SchemaError`` on malformed timestamps, reporting the feed and smallest bad value. Missing values pass."""
    count, example = (
        df.where(is_malformed(raw_expr, parsed_expr))
        .selectExpr("count(*)", f"min({raw_expr})")
        .first()
    )
    if count:
        raise SchemaError(f"{feed} has {count} malformed times, such as {example!r}")


def feed_fingerprint(spark: SparkSession, data_dir: str, *feeds: str) -> str:
    """Return a fingerprint that changes whenever one of the feeds is modified, added or removed."""
    fingerprints = []
    for feed in feeds:
        with suppress(FileNotFoundError):
            fingerprints.append(locate_feed(spark, data_dir, feed)[0].fingerprint())
    return "\n".join(fingerprints)


def _feed_column_types(feed: str) -> dict[str, str]:
    return dict(field.split() for field in SCHEMAS[feed].split(","))


def _to_ddl_schema(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{quote(name)} {dtype}" for name, dtype in column_types.items())


def _csv_schema(
    spark: SparkSession, path: SharedPath, column_types: Mapping[str, str]
) -> str:
    """Build a DDL schema in CSV column order, reading only the header. Undeclared columns default to string."""
    header = (
        spark.read.options(**CSV_DIALECT).csv(str(path)).columns
        if path.size()
        else column_types
    )
    return _to_ddl_schema({name: column_types.get(name, "string") for name in header})


def _scan(
    spark: SparkSession, path: SharedPath, file_format: str, feed: str
) -> DataFrame:
    tune_for_wide_tables(spark)
    if file_format != "csv":
        return spark.read.format(file_format).load(str(path))
    # Only site_readings has undeclared measure columns, so it is the only feed that needs schema inference.
    inferred_types = (
        dict(read_uniform_csv(spark, path).dtypes) if feed == "site_readings" else {}
    )
    return read_uniform_csv(
        spark, path, _csv_schema(spark, path, inferred_types | _feed_column_types(feed))
    )


def _conform_to_feed(raw_df: DataFrame, file_format: str, feed: str) -> DataFrame:
    if file_format == "binaryFile":
        return as_file_rows(raw_df)
    return conform_to_schema(
        raw_df.drop(UNNAMED_INDEX) if file_format == "csv" else raw_df, feed
    )
