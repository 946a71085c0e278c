"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from gridseries.functions.sql import is_one_of, literal, quote, struct_of
from gridseries.operators.columns import with_derived_columns, select_with_exprs
from gridseries.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row counter in this many low bits and the partition ID above them.
_ROW_BITS = 33


class RankedTable:
    """A table ranked by the given columns in ascending order, nulls last.

    The table is range-partitioned, sorted and checkpointed. Checkpointing fixes the sampled range bounds, so
    positions are stable if an executor is lost later. Only one count per partition is collected to the driver.

    Attributes:
        rows: The input with a consecutive, 1-based ``position`` column.
        size: The number of rows.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]):
        self._order = list(order)
        sort_columns = [asc_nulls_last(quote(column)) for column in order]
        # Break ties by input partition ID so duplicate rows can be split across range partitions.
        partitioned_df = with_derived_columns(
            df, {"_origin": "spark_partition_id()"}
        ).repartitionByRange(*sort_columns, "_origin")
        checkpointed_df = checkpoint(
            select_with_exprs(
                partitioned_df.sortWithinPartitions(*sort_columns),
                df.columns,
                {"_id": "monotonically_increasing_id()"},
            )
        )
        partition_id = f"int(shiftright(_id, {_ROW_BITS}))"
        partition_sizes = dict(
            checkpointed_df.groupBy(expr(partition_id)).count().collect()
        )
        offsets = list(
            accumulate(
                (
                    partition_sizes.get(index, 0)
                    for index in range(max(partition_sizes, default=0) + 1)
                ),
                initial=0,
            )
        )
        position = f"{literal(offsets)}[{partition_id}] + _id % {1 << _ROW_BITS} + 1"
        self.size: int = offsets[-1]
        self.rows = select_with_exprs(
            checkpointed_df, df.columns, {"position": position}
        )

    def leading(self, counts: Sequence[int]) -> list[str]:
        """Return a SQL predicate that selects the first N rows for each N in ``counts``.

        The sort key must be unique. The predicates reference only the sort columns, so they can
        filter a much wider table without a join.
        """
        boundary_rows = (
            self.rows.where(is_one_of("position", counts))
            .select("position", *self._order)
            .collect()
        )
        predicates = {0: "false"}
        for position, *values in boundary_rows:
            upper_bound = ", ".join(
                f"{literal(value)} AS {quote(name)}"
                for name, value in zip(self._order, values)
            )
            predicates[position] = (
                f"({struct_of(self._order)} <= struct({upper_bound}))"
            )
        return [predicates[count] for count in counts]
