"""Aggregate expressions with the null handling required by the reports."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    isnull,
    lit,
    map_from_arrays,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillwise.functions import ColumnOrName, column

# Largest vocabulary that fits in a 64-bit mask. Bit 0 is reserved for out-of-vocabulary names.
MAX_VOCABULARY = 63


def value_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Return ``value`` where the condition is true, otherwise null, which aggregates ignore."""
    return when(column(condition), column(value))


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def any_row_matches(condition: ColumnOrName) -> Column:
    """Return whether any row in the group satisfies the condition. Never null."""
    return coalesce(bool_or(condition), lit(False))


def collect_distinct_names(
    name: ColumnOrName, vocabulary: Sequence[str] | None = None
) -> Column:
    """Collect distinct non-null names in code point order, limited to ``vocabulary`` if given.

    ``collect_set`` buffers an object per group, causing sort-based aggregation and disabling
    whole-stage codegen. Small vocabularies are aggregated as a bitmask instead, which avoids both.
    """
    name = column(name)
    if not vocabulary or len(vocabulary) > MAX_VOCABULARY:
        filtered_name = (
            name if vocabulary is None else value_if(name.isin(*vocabulary), name)
        )
        return sort_array(collect_set(filtered_name))
    terms = sorted(vocabulary)
    bit_index = coalesce(array_position(lit(terms), name).cast("int"), lit(0))
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    # Decoding four bits at a time keeps the generated code small enough for the JVM to compile.
    offsets = range(0, len(terms), 4)
    return concat(
        *(
            _decode_bitmask(terms[i : i + 4], shiftright(bitmask, i + 1))
            for i in offsets
        )
    )


def named_map(values: Mapping[str | float, Column]) -> Column:
    """Build a map of results computed in one pass. Exploding it yields a row each, in order."""
    return map_from_arrays(lit(list(values)), array(*values.values()))


def first_matching_row(condition: ColumnOrName, *order_by: str) -> Column:
    """Return a struct of the ``order_by`` columns from the first row that meets the condition.

    Rows are compared column by column, ascending, with nulls last.
    """
    fields = []
    for name in order_by:
        fields += [isnull(name).alias(f"{name}_missing"), col(name)]
    return F.min(value_if(condition, struct(*fields)))


def _decode_bitmask(terms: Sequence[str], bitmask: Column) -> Column:
    """Decode the low bits of ``bitmask`` to terms using a constant lookup table of all subsets."""
    masks = range(2 ** len(terms))
    subsets = [
        [term for bit, term in enumerate(terms) if mask >> bit & 1] for mask in masks
    ]
    lookup_table = from_json(lit(json.dumps(subsets)), "array<array<string>>")
    return lookup_table[bitmask.bitwiseAND(masks[-1])]
