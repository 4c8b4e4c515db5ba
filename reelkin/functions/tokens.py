"""From lists of names to tokens. All list results are empty rather than null, unless stated."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    typeof,
    when,
    xxhash64,
)

DIRECTOR = "Director"


def or_empty(strings: Column | str) -> Column:
    """A list of strings, with an empty list in place of null."""
    return coalesce(strings, expr("CAST(array() AS array<string>)"))


def first_n_strings(strings: Column | str, n: int = 5) -> Column:
    """The first ``n`` entries that are neither null nor empty."""
    return or_empty(F.slice(array_remove(array_compact(strings), ""), 1, n))


def first_n_names(entries: Column, n: int = 3) -> Column:
    """The first ``n`` names, by list position, that are neither null nor empty."""
    return first_n_strings(entries["name"], n)


def names_by_role(crew: Column | str, role: str = DIRECTOR) -> Column:
    """The names, nulls included, of all crew entries whose job is exactly ``role``."""
    return or_empty(F.filter(crew, lambda entry: entry["job"] == role)["name"])


def first_name_by_role(crew: Column | str, role: str = DIRECTOR) -> Column:
    """The name of the first entry with that job, as a list of one. It is null if that entry is absent or nameless."""
    lists = transform(
        names_by_role(crew, role), lambda name: when(name.isNotNull(), array(name))
    )
    return get(lists, 0)


def without_spaces(name: Column) -> Column:
    """Remove U+0020 and lowercase. Tabs, punctuation and accents stay."""
    return lower(replace(name, lit(" ")))


def ascii_alnum(name: Column) -> Column:
    """Keep only ASCII letters and digits, and lowercase them."""
    return lower(regexp_replace(name, "[^a-zA-Z0-9]", ""))


def as_list(names: Column | str) -> Column:
    """A list of names as it is, and a single name as a list of one.

    The choice is made by the column's type when the query is planned. Both branches must be valid for either type,
    which the way through a variant achieves.
    """
    names = col(names) if isinstance(names, str) else names
    single = array_compact(array(names.cast("string")))
    return when(typeof(names) == "string", single).otherwise(
        names.cast("variant").cast("array<string>")
    )


def normalize_spaces(names: Column | str) -> Column:
    """Apply :func:`without_spaces` to each of a list of names, or to one. A name left empty stays, as a token."""
    return or_empty(transform(as_list(names), without_spaces))


def normalize_alnum(names: Column | str) -> Column:
    """Apply :func:`ascii_alnum` to each of a list of names, or to one. A name left empty stays, as a token."""
    return or_empty(transform(as_list(names), ascii_alnum))


def concat_tokens(*lists: Column | str) -> Column:
    """Join lists in order, keeping repeats. A null list adds nothing."""
    return concat(*map(or_empty, lists))


def distinct_names(names: Column | str) -> Column:
    """Each name once, without nulls and empty names."""
    return array_except(names, expr("array('', CAST(NULL AS string))"))


def words(text: Column | str) -> Column:
    """A text's maximal runs of Unicode letters, lowercased."""
    return or_empty(
        transform(regexp_extract_all(text, lit(r"\p{L}+"), 0), lambda word: lower(word))
    )


def hash_tokens(tokens: Column | str) -> Column:
    """Tokens as 64-bit hashes, which are cheaper to shuffle and to compare."""
    return transform(tokens, lambda token: xxhash64(token))


def count_occurrences(tokens: Column | str, token: Column) -> Column:
    """How often a list has a token."""
    return size(tokens) - size(array_remove(tokens, token))


def token_score(left: Column | str, right: Column | str) -> Column:
    """The dot product of two token lists' counts."""
    return aggregate(
        array_intersect(left, right),
        lit(0.0),
        lambda score, token: score
        + count_occurrences(left, token) * count_occurrences(right, token),
    )
