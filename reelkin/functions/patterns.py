"""Search patterns: unanchored Java regular expressions with Unicode-aware, case-insensitive matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    try_reflect,
    upper,
    when,
)

IGNORE_CASE = "(?iu)"

# Applied in order, these rules replace everything in a pattern except required literal text with a dot.
_MASKING_RULES = (
    (r"\\(?:[^0-9A-Za-z]|[AbBdDfhHnrRsStvVwWzZ])", "."),  # two-character escapes
    (r"\[\^?+[^\[\]]+\]", "."),  # non-nested character classes
    (r"\A\(([^()?][^()]*)\)\z", "$1"),  # unwrap a group that encloses the whole pattern
    (r"\((?!\?[^:=!<>])[^()]*\)", "."),  # innermost groups, unless they set flags
    (r"\((?!\?[^:=!<>])[^()]*\)", "."),  # second pass for their enclosing groups
    (r"[^|\\\[\]()]?(?:[?*+]|\{[0-9,]*\})+", "."),  # quantified atoms
)
_UNSUPPORTED_SYNTAX = r"[\\\[\]()]"

# Detect repeated groups of single-character alternatives, and syntax that could change how such a group is parsed.
_ONE_CHARACTER = r"(?:[^\\()\[\]{}|^$*+?]|\\[^0-9A-Za-z]|\\[dDfhHnrsStvVwW]|\[\^?+[^\[\]]*[^\[\]\\]\])"
_REPEATED_ALTERNATION = (
    rf"(?<!\\)\((\?:)?({_ONE_CHARACTER}(?:\|{_ONE_CHARACTER}){{1,64}})\)(?=[*+{{])"
)
_AMBIGUOUS_SYNTAX = r"\\[Qc]|\[\^?\]|\\\]|\[[^\]]*[(\[]|\(\?[a-zA-Z-]*x"

# Java's regex engine recurses once per iteration of some quantifiers, and once per pattern node.
_MAY_RECURSE = r"\)|\{|\\[RX]|(?s:^.{500})"


def to_case_insensitive_regex(pattern: Column | str) -> Column:
    """Prefix a column of search patterns with the Unicode case-insensitive flags."""
    return concat(lit(IGNORE_CASE), pattern)


def is_valid_pattern(pattern: Column | str) -> Column:
    """Check whether the pattern compiles as a Java regex. Return false for null."""
    regex = to_case_insensitive_regex(pattern)
    return (
        regex.isNotNull()
        & try_reflect(lit("java.util.regex.Pattern"), lit("compile"), regex).isNotNull()
    )


def to_stack_safe_regex(pattern: Column | str) -> Column:
    r"""Convert a valid search pattern to an equivalent regex in which repetitions such as ``(.|\n)*`` are stack-safe.

    Moving the alternation into a lookahead makes the group fixed-width, so Java repeats it without recursion.
    """
    rewritten = regexp_replace(pattern, _REPEATED_ALTERNATION, r"($1(?=$2)[\\s\\S])")
    is_ambiguous = regexp_like(pattern, lit(_AMBIGUOUS_SYNTAX))
    return when(is_ambiguous, to_case_insensitive_regex(pattern)).otherwise(
        to_case_insensitive_regex(rewritten)
    )


def try_match(text: Column | str, regex: Column | str) -> Column:
    """Check whether a valid regex matches anywhere in the text. Return null on stack overflow.

    A stack overflow in a Spark function kills the executor, but in a reflective call it is an ordinary exception.
    Regexes that may recurse therefore use reflection to append a marker to the first match, then compare text lengths.
    """
    replace_first = lit("org.apache.commons.lang3.RegExUtils"), lit("replaceFirst")
    marked_text = try_reflect(*replace_first, text, regex, lit("$0."))
    may_recurse = regexp_like(
        substring(regex, len(IGNORE_CASE) + 1, length(regex)), lit(_MAY_RECURSE)
    )
    return when(may_recurse, length(marked_text) > length(text)).otherwise(
        regexp_like(text, regex)
    )


def fold_case(text: Column | str) -> Column:
    """Case-fold text so characters that a search treats as equal are identical. Substring containment is preserved."""
    return upper(
        lower(replace(text, lit("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"), lit("i")))
    )


def required_literals(pattern: Column | str) -> Column:
    """Extract the case-folded literals that a match must contain, for each alternative of a valid pattern.

    Extraction is conservative: a pattern with unsupported syntax requires only the empty string.
    """
    masked_pattern = pattern
    for rule_regex, replacement in _MASKING_RULES:
        masked_pattern = regexp_replace(masked_pattern, rule_regex, replacement)
    folded_pattern = when(masked_pattern.rlike(_UNSUPPORTED_SYNTAX), "").otherwise(
        fold_case(masked_pattern)
    )
    return transform(
        split(folded_pattern, r"\|"), lambda alternative: split(alternative, r"[.^$]")
    )
