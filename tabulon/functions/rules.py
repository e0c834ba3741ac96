"""Business rules of the reports, as native column expressions.

Each rule is a plain ``Column`` so that it can be used from the DataFrame API
and, through ``tabulon.sources.catalog.register_functions``, from SQL.  None
of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import as_column
from tabulon.functions.numbers import INTEGER_PATTERN, exact_difference, read_integer, read_number

# Age band labels of the travel reports.
BELOW_20 = "BELOW 20"
BETWEEN_20_AND_35 = "BETWEEN 20 & 35"
ABOVE_35 = "ABOVE 35"

# Player levels of the medals that have them: from age 32, and below it.  Any other medal is a novice's.
MEDAL_LEVELS = {"gold": ("Professional", "Amateur"), "silver": ("Expert", "Rookie")}
NOVICE = "Novice"
SENIOR_AGE = 32

# A reading deviates when target and actual differ by more than this many degrees.
DEVIATION_LIMIT = 5


def age_band(age_text: Column | str) -> Column:
    """Age band of a traveller from an age stored as text.

    The age is read as a number and truncated toward zero.  Below 20 is
    ``BELOW 20`` and above 35 is ``ABOVE 35``; 20, 35, ``'35.5'``, unreadable
    text and null all fall in the middle band.  Comparing the untruncated
    value with 20 and 36 gives the same bands as truncating first, and cannot
    overflow an integer.
    """
    age = read_number(age_text)
    return (
        F.when(age < 20, F.lit(BELOW_20))
        .when(age >= 36, F.lit(ABOVE_35))
        .otherwise(F.lit(BETWEEN_20_AND_35))
    )


def deviation_flag(target: Column | str, actual: Column | str) -> Column:
    """1 when target and actual differ by more than 5 degrees, else 0.

    A difference of exactly 5 is not flagged, and a missing temperature gives
    0.  The difference is taken in bigint, so int inputs cannot overflow.
    """
    diff = exact_difference(target, actual)
    return F.when(F.abs(diff) > DEVIATION_LIMIT, F.lit(1)).otherwise(F.lit(0))


def temperature_change(target: Column | str, actual: Column | str) -> Column:
    """The deviation test as a function: 1 or 0, or null when a temperature is missing."""
    diff = exact_difference(target, actual)
    return (F.abs(diff) > DEVIATION_LIMIT).cast("int")


def full_name(first: Column | str, last: Column | str) -> Column:
    """Display name: ``'Mr.'``, the first two characters of the first name, a space, the last name.

    ``alex, ray`` gives ``Mr.al ray``; a one-letter first name is used whole.
    Characters are Unicode code points.  A null name gives null.
    """
    return F.concat(F.lit("Mr."), F.substring(as_column(first), 1, 2), F.lit(" "), as_column(last))


def proficiency(medal: Column | str, age_text: Column | str) -> Column:
    """Player level from the medal and the age, by ``MEDAL_LEVELS``.

    The medal is compared exactly, without trimming or case folding, and any
    other medal, or none, gives ``Novice`` without looking at the age.  For
    gold and silver an age that is missing or not a whole number (surrounding
    spaces allowed) gives null, because a level cannot be given.
    """
    medal, age = as_column(medal), read_integer(age_text)
    level = F.lit(NOVICE)
    for name, (senior, junior) in MEDAL_LEVELS.items():
        own = F.when(age >= SENIOR_AGE, F.lit(senior)).when(age < SENIOR_AGE, F.lit(junior))
        level = F.when(medal == name, own).otherwise(level)
    return level


def has_unreadable_age(medal: Column | str, age_text: Column | str) -> Column:
    """True for a gold or silver record whose age is missing or not a whole number."""
    return F.coalesce(as_column(medal).isin(*MEDAL_LEVELS), F.lit(False)) & read_integer(age_text).isNull()


def proficiency_sql(medal: str, age_text: str) -> str:
    """The rule of :func:`proficiency` as a Spark SQL expression over two column names."""
    pattern = INTEGER_PATTERN.replace("\\", "\\\\")
    age = f"try_cast(regexp_extract({age_text}, '{pattern}', 1) AS INT)"
    levels = "".join(
        f" WHEN '{name}' THEN CASE WHEN {age} >= {SENIOR_AGE} THEN '{senior}' WHEN {age} < {SENIOR_AGE} THEN '{junior}' END"
        for name, (senior, junior) in MEDAL_LEVELS.items()
    )
    return f"CASE {medal}{levels} ELSE '{NOVICE}' END"
