"""Size validation for baskets, the lists of titles submitted by users."""

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_remove, array_size, when

MAX_SEEDS = 3


def without_blanks(titles: Column | str) -> Column:
    """Remove null and empty titles, preserving order and duplicates."""
    return array_remove(array_compact(titles), "")


def check_basket_size(
    titles: Column | str,
    min_size: int = 1,
    max_size: int = MAX_SEEDS,
    drop_blank: bool = False,
) -> Column:
    """Return ``too_many``, ``empty`` or ``ok``. Duplicates count, as do blank titles unless ``drop_blank`` is set."""
    size = array_size(without_blanks(titles) if drop_blank else titles)
    return (
        when(size > max_size, "too_many")
        .when(size >= min_size, "ok")
        .otherwise("empty")
    )
