"""Classification and clean-up rules of the docket, as Spark column expressions.

Every rule is a plain ``Column -> Column`` function so that it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank abbreviations per rank class, matched exactly (case-sensitive, untrimmed).
# Anything else, NULL included, is 'unassigned'.
RANK_CLASSES = {
    "enlisted": ["AB", "Amn", "A1C", "SrA", "Sgt", "SSgt", "TSgt", "MSgt", "SMSgt", "CMSgt", "Spc3"],
    "officer": ["2d Lt", "1st Lt", "1st Lt (E)", "Capt", "Capt (E)", "Maj", "Lt Col", "Col", "Maj Gen"],
    "cadet": ["AFC1", "AFC2", "AFC3", "AFC4"],
}

# Sentence flags and the case-sensitive substrings that set them, in output column order.
# 'forefeiture' is the published column name and is kept as spelt.
SENTENCE_FLAGS = [
    ("acquitted", ["Acquitted"]),
    ("confinement", ["Confinement", "confinement"]),
    ("discharge", ["Discharge", "BCD", "DD", "DIS"]),
    ("forefeiture", ["Forfeiture", "forfeitures", "Fine"]),
    ("labor", ["labor"]),
    ("reduction", ["Red", "Reduction"]),
    ("reprimand", ["Reprimand"]),
    ("no_trial_set", ["No Trial Set"]),
    ("restriction", ["restriction"]),
]

FLAG_NAMES = [name for name, _ in SENTENCE_FLAGS]

# Published order of the flags in the inactive mart, where restriction precedes no_trial_set.
MART_FLAG_ORDER = ["acquitted", "confinement", "discharge", "forefeiture", "labor", "reduction",
                   "reprimand", "restriction", "no_trial_set"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_type(rank_abv) -> Column:
    """'enlisted', 'officer', 'cadet' or 'unassigned' from a rank abbreviation."""
    col = _c(rank_abv)
    expr = None
    for label, abbreviations in RANK_CLASSES.items():
        cond = col.isin(abbreviations)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unassigned"))


def sentence_flag(sentence, substrings) -> Column:
    """True when the text contains any substring; NULL text gives False, never NULL."""
    col = _c(sentence)
    hit = None
    for s in substrings:
        cond = col.contains(s)
        hit = cond if hit is None else (hit | cond)
    return F.coalesce(hit, F.lit(False))


def sentence_flag_columns(sentence="sentence", order=None) -> list[Column]:
    """The nine flags as aliased columns, in ``order`` (default: definition order)."""
    rules = dict(SENTENCE_FLAGS)
    return [sentence_flag(sentence, rules[name]).alias(name) for name in (order or FLAG_NAMES)]


def article_number(article) -> Column:
    """Keep only the digits; the result stays text ('112a(2)' -> '1122', 'None' -> '')."""
    return F.regexp_replace(_c(article), "[^0-9]", "")


def article_suffix(article) -> Column:
    """Remove every digit from the original article ('112a(2)' -> 'a()')."""
    return F.regexp_replace(_c(article), "[0-9]", "")


def clean_title(title) -> Column:
    """Remove every ':'; no trimming."""
    return F.replace(_c(title), F.lit(":"), F.lit(""))


def name_slot(name, i: int) -> Column:
    """The i-th (1-based) comma-separated field, untrimmed; '' when missing, NULL for NULL."""
    return F.split_part(_c(name), F.lit(","), F.lit(i))


def strict_int(text) -> Column:
    """Whole number in 32-bit range after ignoring surrounding white space, NULL kept.

    Any other text raises at run time (ANSI cast), failing the job rather than the row.
    """
    return _c(text).cast("int")


def case_status(completion_date, start_date) -> Column:
    """'completed' when tried, else 'scheduled' when a start date is set, else 'pending'."""
    return (F.when(_c(completion_date).isNotNull(), F.lit("completed"))
            .when(_c(start_date).isNotNull(), F.lit("scheduled"))
            .otherwise(F.lit("pending")))


def is_active_case() -> Column:
    """Pending-trial filter: no outcome field set and a rank present ('' is not NULL)."""
    return (F.col("tr140a_url").isNull() & F.col("trial_completion_date").isNull()
            & F.col("verdict").isNull() & F.col("forum").isNull() & F.col("sentence").isNull()
            & F.col("rank_abbrv").isNotNull())


def is_inactive_case() -> Column:
    """Unscheduled filter: no scheduled trial start ('' is not NULL)."""
    return F.col("scheduled_trial_start_date").isNull()


def written_date(text) -> Column:
    """Text that is exactly YYYY-MM-DD or MM/DD/YYYY and names a real day, as a date; else NULL."""
    iso = F.regexp_replace(_c(text), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso).try_cast("date")
