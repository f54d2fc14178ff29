"""Decode packed observations into typed flat-table columns.

Every field of a profile becomes one Spark expression, and all fields of a
profile are produced by a single ``select`` so that the packed strings are
parsed once per row and the whole decode runs in one code-generated stage
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenflat.functions import observations as ob
from screenflat.operators.rules import (
    ALWAYS_NULL,
    CODED,
    DIGITS,
    DT,
    FIRST,
    FLOAT,
    INT,
    SMALL,
    STR,
    TIMES,
    TINY,
    VALUES,
    FieldRule,
    profile_rules,
)

# Inclusive ranges of the integer column types.
INTEGER_RANGES = {TINY: (-128, 127), SMALL: (-32768, 32767), INT: (-(2**31), 2**31 - 1)}

ENTRIES = "_entries"
CONCEPTS = "_concepts"
TIME_ENTRIES = "_time_entries"


def sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def values_sql(source: str, concept: str) -> str:
    """SQL for all values of ``concept`` in the entry list column ``source``."""
    prefix = f"{concept}="
    return (
        f"transform(filter({source}, e -> startswith(e, {sql_text(prefix)})), "
        f"e -> substring(e, {len(prefix) + 1}))"
    )


def mentions_sql(packed: str, concept: str) -> str:
    """SQL that is false where the packed string can hold no entry of ``concept``:
    a text search, much cheaper than going through the entries."""
    return f"contains({packed}, {sql_text(f'!!{concept}=')})"


def datetime_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, {sql_text(ob.DATETIME_REGEX)}, 0) AS TIMESTAMP_NTZ)"


def number_sql(text: str) -> str:
    regex = sql_text(ob.NUMBER_REGEX)
    return f"try_cast(regexp_extract({text}, {regex}, 1) AS DECIMAL(38,10))"


def has_concept_sql(concept: str) -> str:
    """SQL that tells whether some entry is of ``concept``: a look at the short list
    of concepts, much cheaper than a search in the packed string."""
    return f"array_contains({CONCEPTS}, {sql_text(concept)})"


def first_value_sql(concept: str) -> str:
    """SQL for the first value of ``concept``, NULL if it has none."""
    place = f"CAST(array_position({CONCEPTS}, {sql_text(concept)}) AS INT) - 1"
    return f"substring(get({ENTRIES}, {place}), {len(concept) + 2})"


def typed_values_sql(concept: str, spark_type: str) -> str:
    """Coerce a concept's values to a column type.

    Text joins every value; numbers and dates read the first value and give
    NULL when it does not parse or does not fit the type.
    """
    if spark_type == STR:
        joined = f"array_join({values_sql(ENTRIES, concept)}, {sql_text(ob.VALUE_SEPARATOR)})"
        return f"CASE WHEN {has_concept_sql(concept)} THEN {joined} END"
    first = first_value_sql(concept)
    if spark_type == DT:
        return datetime_sql(first)
    if spark_type == FLOAT:
        return f"CAST({number_sql(first)} AS FLOAT)"
    return f"try_cast(round({number_sql(first)}, 0) AS {spark_type})"


def coded_sql(rule: FieldRule) -> str:
    """The code of the first answer rule that matches: a whole entry, or the start
    of one."""
    branches = []
    for answer, code in rule.answers:
        if rule.anywhere:
            cond = f"contains(obs, {sql_text(f'!!{rule.concept}={answer}!!')})"
        elif rule.prefix_match:
            cond = f"exists({ENTRIES}, e -> startswith(e, {sql_text(f'{rule.concept}={answer}')}))"
        else:
            cond = f"array_contains({ENTRIES}, {sql_text(f'{rule.concept}={answer}')})"
        branches.append(f"WHEN {cond} THEN {code}")
    return f"CAST(CASE {' '.join(branches)} END AS {rule.type})"


def legacy_first_sql(concept: str) -> str:
    marker = sql_text(f"!!{concept}=")
    cut = f"substring_index(substring(obs, locate({marker}, obs)), {sql_text(ob.VALUE_SEPARATOR)}, 1)"
    return f"CASE WHEN contains(obs, {marker}) THEN replace(replace({cut}, {marker}, ''), '!!', '') END"


def legacy_digits_sql(concept: str, spark_type: str) -> str:
    return f"try_cast(nullif(regexp_extract({legacy_first_sql(concept)}, '^[0-9]+', 0), '') AS {spark_type})"


def field_sql(rule: FieldRule) -> str:
    """SQL for one decoded field, named after the rule.

    The expression reads ``encounter_type``, ``obs``, the entry lists ``_entries`` /
    ``_time_entries`` and the entries' concepts, ``_concepts``.  Text is
    gathered from the entries only where one is of the concept.
    """
    name = f"`{rule.column}`"
    if rule.kind == ALWAYS_NULL:
        return f"CAST(NULL AS {rule.type}) AS {name}"
    conds = []
    if rule.forms is not None:
        conds.append(f"encounter_type IN ({', '.join(str(f) for f in rule.forms)})")
    read = rule.read_concept or rule.concept
    if rule.when_answer is not None:
        conds.append(f"array_contains({ENTRIES}, {sql_text(f'{rule.concept}={rule.when_answer}')})")
    elif rule.read_concept is not None or rule.kind == TIMES:
        # The time (or the other concept) is only read when the concept is present.
        conds.append(has_concept_sql(rule.concept))
    if rule.kind == CODED:
        value = coded_sql(rule)
    elif rule.kind == VALUES:
        value = typed_values_sql(read, rule.type)
    elif rule.kind == TIMES:
        value = datetime_sql(f"get({values_sql(TIME_ENTRIES, read)}, 0)")
    elif rule.kind == FIRST:
        text = legacy_first_sql(rule.concept)
        value = datetime_sql(text) if rule.type == DT else text
    elif rule.kind == DIGITS:
        value = legacy_digits_sql(rule.concept, rule.type)
    else:
        raise ValueError(f"unknown field kind {rule.kind!r}")
    if conds:
        value = f"CASE WHEN {' AND '.join(conds)} THEN {value} END"
    return f"CAST({value} AS {rule.type}) AS {name}"


def field_column(rule: FieldRule) -> Column:
    """One decoded field as a column expression (see ``field_sql``)."""
    return F.expr(field_sql(rule))


def coded_value(rule: FieldRule, values: Column) -> Column:
    """The code of the first answer rule that matches the given values."""
    chain = None
    for answer, code in rule.answers:
        cond = F.exists(values, _starts_with(answer)) if rule.prefix_match else F.array_contains(values, answer)
        chain = F.when(cond, F.lit(code)) if chain is None else chain.when(cond, F.lit(code))
    return chain.cast(rule.type)


def _starts_with(prefix: str):
    def test(value: Column) -> Column:
        return value.startswith(prefix)

    return test


def with_entries(df: DataFrame) -> DataFrame:
    """Add the parsed entry lists of ``obs`` and ``obs_datetimes``."""
    entries = {ENTRIES: ob.entry_list(F.col("obs")), TIME_ENTRIES: ob.entry_list(F.col("obs_datetimes"))}
    return df.withColumns(entries).withColumn(CONCEPTS, F.transform(ENTRIES, ob.entry_concept))


def decode_fields(
    df: DataFrame,
    rules: Iterable[FieldRule] | str = "current",
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Decode a profile's fields (or the given rules).

    ``df`` needs ``encounter_type``, ``obs`` and ``obs_datetimes``.  The result
    holds the ``keep`` columns (default: every input column except the packed
    strings) followed by one column per rule.

    The packed strings are parsed into entry lists once, and all fields are read
    from those lists in one projection.  The observation times are parsed only on
    the forms that read them.
    """
    rule_list = profile_rules(rules) if isinstance(rules, str) else tuple(rules)
    if keep is None:
        keep = [c for c in df.columns if c not in ("obs", "obs_datetimes")]
    timed = [r for r in rule_list if r.kind == TIMES]
    read = [
        (f"encounter_type IN ({', '.join(str(f) for f in r.forms)}) AND " if r.forms else "") + mentions_sql("obs", r.concept) for r in timed
    ]
    times = F.when(F.expr(" OR ".join(f"({x})" for x in read) or "false"), ob.entry_list(F.col("obs_datetimes")))
    parsed = df.withColumns({ENTRIES: ob.entry_list(F.col("obs")), TIME_ENTRIES: times})
    parsed = parsed.withColumn(CONCEPTS, F.transform(ENTRIES, ob.entry_concept))
    return parsed.selectExpr(*[f"`{c}`" for c in keep], *[field_sql(r) for r in rule_list])
