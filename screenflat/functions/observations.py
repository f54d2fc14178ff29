"""Column expressions over packed observation strings.

An observation string packs entries ``!!<concept>=<value>!!`` joined by
``" ## "``, e.g. ``!!1839=1246!! ## !!10402=9434!! ## !!10402=2322!!``.
A concept may repeat (multi-select questions), values are never escaped, and
free text may itself contain ``" ## "`` or ``!!``.

Entries are read left to right: an entry starts with ``!!``, the concept
digits and ``=``; its value runs to the first later ``!!`` that is followed by
``" ## "`` or by the end of the string.  Text between entries that does not
start an entry is skipped.  Everything here is a built-in Spark expression, so
decoding stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One entry, captured without its surrounding "!!": "<digits>=<value>".
# (?s) lets free text span line breaks; \z is the true end of the string.
ENTRY_REGEX = r"(?s)!!([0-9]+=.*?)!!(?= ## |\z)"

# The separator placed between the values of a repeated concept.
VALUE_SEPARATOR = " ## "

# A number as the typed fields accept it: optional sign, digits, optional
# fraction, surrounding blanks allowed.
NUMBER_REGEX = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"

# The two date formats a date field accepts.
DATETIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

_BIG = 2147483647


def entry_list(packed: Column) -> Column:
    """All entries of a packed string as ``array<string>`` of ``"c=value"``.

    NULL input gives NULL, an empty string gives an empty array.
    """
    return F.regexp_extract_all(packed, F.lit(ENTRY_REGEX), 1)


def entry_concept(entry: Column) -> Column:
    """Concept digits of one ``"c=value"`` entry, as text."""
    return F.substring_index(entry, "=", 1)


def entry_value(entry: Column) -> Column:
    """Value of one ``"c=value"`` entry, kept exactly (may be empty)."""
    return F.substring(entry, F.instr(entry, "=") + 1, _BIG)


def has_concept(entries: Column, concept: str) -> Column:
    """True when some entry is of ``concept`` (compared as text)."""
    prefix = f"{concept}="
    return F.exists(entries, lambda e: e.startswith(prefix))


def has_answer(entries: Column, concept: str, answer: str) -> Column:
    """True when the whole entry ``!!concept=answer!!`` is present."""
    return F.array_contains(entries, f"{concept}={answer}")


def has_answer_prefix(entries: Column, concept: str, answer: str) -> Column:
    """True when an entry of ``concept`` has a value starting with ``answer``."""
    prefix = f"{concept}={answer}"
    return F.exists(entries, lambda e: e.startswith(prefix))


def concept_values(entries: Column, concept: str) -> Column:
    """All values of ``concept`` in entry order, as ``array<string>``."""
    prefix = f"{concept}="
    start = len(prefix) + 1
    return F.transform(
        F.filter(entries, lambda e: e.startswith(prefix)),
        lambda e: F.substring(e, start, _BIG),
    )


def joined_values(values: Column) -> Column:
    """Values joined with the separator; NULL when there are none."""
    return F.when(F.size(values) > 0, F.array_join(values, VALUE_SEPARATOR))


def first_value(values: Column) -> Column:
    """The first value, or NULL when there are none."""
    return F.get(values, 0)


def parse_number(text: Column) -> Column:
    """A numeric text as ``decimal(38,10)``; NULL when it is not a number."""
    digits = F.regexp_extract(text, NUMBER_REGEX, 1)
    return F.when(text.rlike(NUMBER_REGEX), digits.try_cast("decimal(38,10)"))


def rounded_integer(text: Column, low: int, high: int, spark_type: str) -> Column:
    """A number rounded half away from zero, NULL outside ``[low, high]``."""
    rounded = F.round(parse_number(text), 0)
    return F.when(rounded.between(low, high), rounded.cast(spark_type))


def parse_datetime(text: Column) -> Column:
    """A ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``.

    Anything else, including impossible dates such as ``2024-13-45`` or
    ``0000-00-00``, gives NULL.  The cast is time-zone free.
    """
    return F.when(text.rlike(DATETIME_REGEX), text.try_cast("timestamp_ntz"))


def legacy_first_value(packed: Column, concept: str) -> Column:
    """The older value reader: text from the first ``!!c=`` to the next
    separator, with the ``!!c=`` marker and every ``!!`` removed.

    It reads the raw string, so a note holding ``" ## "`` is cut there.
    """
    marker = f"!!{concept}="
    tail = packed.substr(F.locate(marker, packed), F.lit(_BIG))
    cut = F.substring_index(tail, VALUE_SEPARATOR, 1)
    value = F.replace(F.replace(cut, F.lit(marker), F.lit("")), F.lit("!!"), F.lit(""))
    return F.when(packed.contains(marker), value)


def legacy_leading_digits(packed: Column, concept: str, spark_type: str) -> Column:
    """The older numeric reader: the digits that the first value of ``concept``
    starts with (``3.7`` gives 3, text gives NULL)."""
    digits = F.regexp_extract(legacy_first_value(packed, concept), r"^[0-9]+", 0)
    return F.nullif(digits, F.lit("")).try_cast(spark_type)


# The entry pattern for engines without look-ahead (DuckDB's RE2): it consumes
# the separator after an entry instead of looking at it, which finds the same
# entries when matches are taken left to right.
ENTRY_REGEX_NO_LOOKAHEAD = r"(?s)!!([0-9]+=.*?)!!(?: ## |$)"
