"""Metered output of power stations, fetched in overlapping daily batches."""

from collections.abc import Iterator
from datetime import timedelta
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession

from gridseries.functions.numbers import parse_number
from gridseries.functions.slots import DAY, slot_of
from gridseries.functions.sql import to_aliased_columns, quote
from gridseries.functions.times import parse_iso_time
from gridseries.operators.columns import (
    with_derived_columns,
    derive_with_pushdown_barrier,
    unique_safe_names,
    select_with_exprs,
    safe_name,
)
from gridseries.operators.filters import filter_between, filter_equal
from gridseries.operators.groups import join_summary
from gridseries.session import alongside
from gridseries.sources.feeds import read_feed, require_parsable_times
from gridseries.sources.output import TableWriter, accepted
from gridseries.sources.scratch import checkpoint, materialize
from gridseries.sources.stored_table import Merge, StoredTable

GENERATION_TIME = parse_iso_time("local_datetime", fraction=True)
UNITS_PER_TABLE = 1_000
UNIT_QUANTITIES = "unit_quantities"

_CELL_KEY = ["area_id", "ts", "unit_name"]
_QUANTITY_MAP = {
    UNIT_QUANTITIES: "map_from_entries(sort_array(collect_list(struct(unit_name, quantity))))"
}
_LATEST_READING_MERGE = Merge(
    ["area_id", "unit_name", "ts"], order=["batch_date", "quantity"]
)


def validate_generation(
    generation: DataFrame, *, need_quantity: bool = False
) -> DataFrame:
    """Parse the timestamp into ``ts`` and the quantity into ``mw``, setting ``problem`` on invalid rows."""
    typed_df = derive_with_pushdown_barrier(
        generation, {"ts": GENERATION_TIME, "mw": parse_number("quantity")}
    )
    problem_expr = f"""CASE
        WHEN ts IS NULL THEN 'unparsable local_datetime'
        WHEN unit_name IS NULL THEN 'no unit_name'
        WHEN {need_quantity} AND mw IS NULL THEN 'quantity is not a number' END"""
    return with_derived_columns(typed_df, {"problem": problem_expr})


def build_sparse_cells(generation: DataFrame) -> DataFrame:
    """Build the sparse generation matrix by summing ``quantity`` per area, timestamp and unit."""
    readings = accepted(validate_generation(generation))
    return materialize(
        readings.groupBy(*_CELL_KEY).agg(
            *to_aliased_columns({"quantity": "coalesce(sum(mw), 0D)"})
        )
    )


def area_units(cells: DataFrame) -> DataFrame:
    """Return each area's units with a sanitized ``column_name``, flagging empty or colliding names."""
    units = with_derived_columns(
        cells.select("area_id", "unit_name").distinct(),
        {"column_name": safe_name("unit_name")},
    )
    units_with_counts = units.join(
        units.groupBy("area_id", "column_name").count(), ["area_id", "column_name"]
    )
    return select_with_exprs(
        units_with_counts,
        units.columns,
        {"name_clash": "count > 1 OR column_name = ''"},
    )


def densify_cells(cells: DataFrame, units: DataFrame) -> DataFrame:
    """Zero-fill each area's time-by-unit matrix, treating a unit without a reading as offline."""
    grid = join_summary(
        cells.select("area_id", "ts").distinct(), units, ["area_id"], spread_by="ts"
    )
    joined_df = grid.join(cells.hint("merge"), _CELL_KEY, "left")
    return select_with_exprs(
        joined_df,
        [*_CELL_KEY, "column_name", "name_clash"],
        {"quantity": "coalesce(quantity, 0D)"},
    )


def area_matrices(
    cells: DataFrame, area_id: int | None, width: int = UNITS_PER_TABLE
) -> Iterator[DataFrame]:
    """Yield one area's matrix as wide tables of at most ``width`` unit columns, ordered by unit name.

    Every table contains all of the area's timestamps. Sanitized column names that collide within a table are numbered.
    The pivot maps each reading directly to its column, so the cost does not scale with rows times units.
    """
    area_cells = filter_equal(cells, "area_id", area_id)
    timestamps = checkpoint(area_cells.select("area_id", "ts").distinct())
    unit_rows = (
        area_cells.select("unit_name").distinct().orderBy("unit_name").toLocalIterator()
    )
    unit_batches = batched((row.unit_name for row in unit_rows), width)
    for units in chain([next(unit_batches, ())], unit_batches):
        readings = filter_between(
            area_cells, "unit_name", min(units, default=None), max(units, default=None)
        )
        pivoted_df = (
            readings.groupBy("ts").pivot("unit_name", list(units)).sum("quantity")
        )
        unit_cols = unique_safe_names(units, reserved=timestamps.columns)
        fill_exprs = {column: f"coalesce({quote(column)}, 0D)" for column in unit_cols}
        yield select_with_exprs(
            timestamps.join(pivoted_df.toDF("ts", *unit_cols), "ts", "left"),
            timestamps.columns,
            fill_exprs,
        )


def matrix_rows(cells: DataFrame) -> DataFrame:
    """Aggregate to one row per area and timestamp, with a map of metered unit quantities and three summary columns.

    Units differ by area, so a map replaces the per-unit columns. A unit missing from the map is treated as offline.
    """
    summary_exprs = {
        "running_units": "count_if(quantity != 0)",
        "generation_total": "sum(quantity)",
    }
    aggregated_df = cells.groupBy("area_id", "ts").agg(
        *to_aliased_columns(summary_exprs | _QUANTITY_MAP)
    )
    unit_counts = cells.groupBy("area_id").agg(
        *to_aliased_columns({"generation_units": "count(DISTINCT unit_name)"})
    )
    return join_summary(aggregated_df, unit_counts, ["area_id"], spread_by="ts")


def unit_features(cells: DataFrame) -> DataFrame:
    """Return one row per area and timestamp, with a quantity map of all the area's units sorted by name."""
    return (
        densify_cells(cells, area_units(cells))
        .groupBy("area_id", "ts")
        .agg(*to_aliased_columns(_QUANTITY_MAP))
    )


def prepare_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matrix_area: int | None = None,
    units_per_table: int = UNITS_PER_TABLE,
    strict: bool = False,
) -> DataFrame:
    """Combine generation batches into each area's time-by-unit matrix in long format, one row per cell.

    Also writes the units whose column names collide, and the wide-format matrix of ``matrix_area`` (by default
    the lowest area ID). The latter goes to ``generation_matrix`` in parts of up to ``units_per_table`` unit columns.
    With ``strict``, a malformed timestamp fails the job.
    """
    generation = read_feed(spark, data_dir, "unit_generation")
    writer = TableWriter(spark, output_dir)
    if strict:
        require_parsable_times(
            generation, "unit_generation", "local_datetime", GENERATION_TIME
        )
    cells = build_sparse_cells(generation)
    units = area_units(cells)

    def write_matrix() -> None:
        area_id = (
            cells.selectExpr("min(area_id)").first()[0]
            if matrix_area is None
            else matrix_area
        )
        writer.parts(
            "generation_matrix", area_matrices(cells, area_id, units_per_table)
        )

    with alongside(
        spark,
        write_matrix,
        lambda: writer.table("generation_name_clashes", units.where("name_clash")),
        lambda: writer.quarantine("unit_generation", validate_generation(generation)),
    ):
        return writer.table("prepared_generation", densify_cells(cells, units))


def load_batches(table: StoredTable, generation: DataFrame) -> None:
    """Upsert raw batches idempotently. The latest batch takes precedence regardless of load order."""
    valid_df = accepted(validate_generation(generation, need_quantity=True))
    table.add(
        _LATEST_READING_MERGE.apply(
            valid_df.selectExpr(
                "area_id", "unit_name", "ts", "mw AS quantity", "batch_date"
            )
        )
    )


def generation_batch_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loads: int = 3,
    partition_days: int = 28,
) -> DataFrame:
    """Upsert generation batches into a table of the latest reading per unit and timestamp.

    The batch dates are split into ``loads`` ranges, each committed separately. Rerunning the job
    after an interruption, or with more batches, neither loses nor duplicates readings.
    """
    generation = read_feed(spark, data_dir, "unit_generation")
    writer = TableWriter(spark, output_dir)
    table = StoredTable(
        spark,
        writer.path("generation_readings"),
        slot_of("ts", partition_days * DAY),
        _LATEST_READING_MERGE,
    )
    validated_df = validate_generation(generation, need_quantity=True)
    with alongside(spark, lambda: writer.quarantine("unit_generation", validated_df)):
        for batches in _split_by_batch_date(generation, loads):
            load_batches(table, batches)
    return table.read()


def _split_by_batch_date(generation: DataFrame, num_splits: int) -> list[DataFrame]:
    min_date, max_date = generation.selectExpr(
        "min(batch_date)", "max(batch_date)"
    ).first()
    if min_date is None:
        return [generation]
    num_days = (max_date - min_date).days + 1
    day_offsets = sorted(
        {num_days * index // num_splits for index in range(num_splits + 1)}
    )
    return [
        filter_between(
            generation,
            "batch_date",
            min_date + timedelta(start),
            min_date + timedelta(end - 1),
        )
        for start, end in zip(day_offsets, day_offsets[1:])
    ]
