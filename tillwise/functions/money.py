"""Currency helpers. Amounts arrive as doubles with cent precision and are summed as integer cents.

Integer sums do not depend on row order, so totals are deterministic under any
partitioning, batching or task retry.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, pmod, rint

from tillwise.functions import ColumnOrName, column
from tillwise.functions.ratios import rounded_ratio


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, or null if it is NaN or overflows 64 bits."""
    return rint(column(amount) * 100).try_cast("bigint")


def to_amount(cents: ColumnOrName) -> Column:
    """Convert cents to a currency amount."""
    return column(cents).cast("double") / 100


def mean_amount(cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total in cents by ``count``, returning an amount rounded half-up to the cent."""
    return rounded_ratio(cents, column(count).cast("double") * 100, 2)


def allocate_cents(
    cents: ColumnOrName, num_shares: ColumnOrName, index: ColumnOrName
) -> Column:
    """Split cents evenly and return share ``index`` (1-based). Earlier shares get the remainder."""
    remainder = pmod(cents, num_shares)
    extra_cent = (column(index) <= remainder).cast("int")
    return (
        call_function("div", column(cents) - remainder, column(num_shares)) + extra_cent
    )
