"""Pagination of ordered rows. Positions and page numbers are 1-based."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number

from linkloom.operators.ranking import with_positions

PAGE_SIZE = 20
# Pages up to this position are read with a per-partition top-N instead of a global sort.
MAX_TOP_ROWS = 1_000


def count_pages(df: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return a single row with row_count, pages and last_page_size. All are 0 for empty input."""
    _require_positive(size=size)
    return df.selectExpr(
        "count(*) AS row_count",
        f"(count(*) + {size} - 1) DIV {size} AS pages",
        f"int(if(count(*) = 0, 0, (count(*) - 1) % {size} + 1)) AS last_page_size",
    )


def assign_pages(
    df: DataFrame, order_by: Sequence[str], size: int = PAGE_SIZE
) -> DataFrame:
    """Prepend ``position`` and ``page`` columns to every row."""
    _require_positive(size=size)
    page_expr = f"(position + {size} - 1) DIV {size} AS page"
    return with_positions(df, order_by).selectExpr(
        "position", page_expr, "* EXCEPT (position)"
    )


def read_page(
    df: DataFrame, order_by: Sequence[str], page: int, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the rows of one page, with ``position`` as the first column."""
    _require_positive(page=page, size=size)
    last_position = page * size
    if last_position <= MAX_TOP_ROWS:
        position = (
            row_number()
            .over(Window.orderBy(*order_by))
            .cast("bigint")
            .alias("position")
        )
        positioned = df.orderBy(*order_by).limit(last_position).select(position, "*")
    else:
        positioned = with_positions(df, order_by)
    return positioned.filter(
        f"position BETWEEN {last_position - size + 1} AND {last_position}"
    )


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
