"""Search patterns: SQL ``LIKE`` with character classes and without an escape character.

``%`` matches zero or more characters, ``_`` exactly one, ``[a-m]`` one in the class and ``[^bdf]``
one not in the class. A pattern with unclosed or empty brackets matches nothing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes are expanded left to right as long as the variant count stays within this limit.
MAX_VARIANTS = 32

_WILDCARD_REGEX = r"\[[^\]]*+\]|[%_\[]"
_NEVER_MATCH_REGEX = r"\P{all}"


def has_wildcards(pattern: Column) -> Column:
    return pattern.rlike(r"[%_\[]")


def extract_literals(pattern: Column) -> Column:
    """Split a pattern on its wildcards into the literal substrings that every match contains."""
    return F.split(pattern, _WILDCARD_REGEX)


def expand_variants(pattern: Column) -> Column:
    """Expand ``pattern`` into class-free variants that together match a superset of its matches.

    Small character classes are enumerated, and the others are replaced with ``_``.
    """

    def extend_prefixes(prefixes: Column, choices: Column) -> Column:
        suffixes = F.when(F.size(prefixes) * F.size(choices) <= MAX_VARIANTS, choices)
        suffixes = F.coalesce(suffixes, F.array(F.lit("_")))
        combinations = F.transform(
            prefixes,
            lambda prefix: F.transform(
                suffixes, lambda suffix: F.concat(prefix, suffix)
            ),
        )
        return F.flatten(combinations)

    variants = F.aggregate(
        F.transform(_tokenize(pattern), _expand_token),
        F.array(F.lit("")),
        extend_prefixes,
    )
    return F.when(pattern.contains("["), variants).otherwise(F.array(pattern))


def prepare(pattern: Column) -> Column:
    """Precompute the struct that ``matches`` needs, so each pattern is parsed only once."""
    literals = extract_literals(pattern)
    has_percent = pattern.contains("%")
    is_simple = (F.size(literals) - has_percent.cast("int") == 1) & ~pattern.contains(
        "["
    )
    return F.struct(
        F.element_at(literals, 1).alias("start"),
        F.element_at(literals, -1).alias("end"),
        has_percent.alias("is_open"),
        F.when(~is_simple, _to_regex(pattern)).alias("regex"),
    )


def matches(text: Column, prepared: Column) -> Column:
    """Check whether the entire text matches a prepared pattern.

    The prefix and suffix checks reject most values, and avoid a regex if the only wildcard is one
    ``%``. Other patterns use ``regexp_instr``, which compiles once for consecutive rows with the
    same pattern; ``regexp_like`` would recompile for every row.
    """
    prefix = prepared["start"]
    suffix = prepared["end"]
    regex = prepared["regex"]
    return (
        F.when(~(text.startswith(prefix) & text.endswith(suffix)), False)
        .when(regex.isNotNull(), F.regexp_instr(text, regex) > 0)
        .when(
            prepared["is_open"], F.length(text) >= F.length(prefix) + F.length(suffix)
        )
        .otherwise(text == prefix)
    )


def _tokenize(pattern: Column) -> Column:
    return F.regexp_extract_all(pattern, F.lit(rf"{_WILDCARD_REGEX}|[^%_\[]++"), 0)


def _parse_class_members(char_class: Column) -> Column:
    """Extract the characters and ranges from a character class."""
    body = F.regexp_extract(char_class, r"(?s)\[\^?+(.*)\]", 1)
    return F.regexp_extract_all(body, F.lit("(?s).-.|."), 0)


def _expand_token(token: Column) -> Column:
    """Return a token's possible expansions. A wildcard character inside a class becomes ``_``."""

    def expand_member(member: Column) -> Column:
        low = F.ascii(member)
        high = F.ascii(F.substring(member, -1, 1))
        # Spark's char function only supports Latin-1.
        is_latin1_range = (low < high) & (high < 256)
        expanded = F.when(
            is_latin1_range,
            F.transform(F.sequence(low, high), lambda code: F.char(code)),
        )
        return F.coalesce(
            F.when(F.length(member) == 1, F.array(member)), expanded, any_char
        )

    any_char = F.array(F.lit("_"))
    characters = F.flatten(F.transform(_parse_class_members(token), expand_member))
    sanitized = F.transform(
        characters, lambda character: F.translate(character, "%[", "__")
    )
    class_choices = F.when(token.startswith("[^"), any_char).when(
        token.startswith("["), sanitized
    )
    return class_choices.otherwise(F.array(token))


def _to_regex(pattern: Column) -> Column:
    """Convert a pattern to an equivalent regular expression.

    An atomic group matches the segment after each ``%`` at its first occurrence. This loses no
    matches and prevents catastrophic backtracking in patterns with many ``%``.
    """
    body = F.array_join(F.transform(_tokenize(pattern), _token_to_regex), "")
    return F.concat(F.lit(r"(?s)\A(?>"), body, F.lit(r"\z)"))


def _token_to_regex(token: Column) -> Column:
    return (
        F.when(token == "%", ")(?>.*?")
        .when(token == "_", ".")
        .when(token.isin("[", "[]", "[^]"), _NEVER_MATCH_REGEX)
        .when(token.startswith("["), _class_to_regex(token))
        .otherwise(_escape(token))
    )


def _class_to_regex(char_class: Column) -> Column:
    members = F.transform(_parse_class_members(char_class), _member_to_regex)
    open_bracket = F.when(char_class.startswith("[^"), "[^").otherwise("[")
    return F.concat(open_bracket, F.array_join(members, ""), F.lit("]"))


def _member_to_regex(member: Column) -> Column:
    low = F.substring(member, 1, 1)
    high = F.substring(member, -1, 1)
    char_range = F.concat(_escape(low), F.lit("-"), _escape(high))
    return F.when(low <= high, char_range).otherwise(_NEVER_MATCH_REGEX)


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
