"""Amounts and kinds of punishment in free-text sentences, as Spark column expressions.

Letter case, runs of white space and the kind of dash don't matter; phrases count as whole words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, perhaps with thousands commas, and the edges of a word.
NUMBER = r"([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?![0-9]|[.,][0-9])"
START, END = r"(?<![\p{L}\p{M}\p{N}_])", r"(?![\p{L}\p{M}\p{N}_])"

# Kinds of discharge with the phrase or abbreviation that names them.
DISCHARGES = {
    "dishonorable": "dishonorable discharge|dd",
    "bad-conduct": "bad-conduct discharge|bcd",
    "dismissal": "dismissal|dis",
}


def plain_text(text: Column) -> Column:
    """Lower-case text with single spaces and plain hyphens."""
    spaced = F.regexp_replace(text, r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+", " ")
    return F.lower(F.regexp_replace(spaced, r"[\p{Pd}\x{2053}\x{207B}\x{208B}\x{2212}]", "-"))


def _numbers(text: Column, pattern: str, group: int = 1) -> Column:
    """The numbers that ``group`` holds in every match of ``pattern``."""
    found = F.regexp_extract_all(text, F.lit(START + pattern + END), F.lit(group))
    return F.transform(found, lambda n: F.replace(n, F.lit(","), F.lit("")).try_cast("bigint"))


def _total(numbers: Column) -> Column:
    """Sum of the numbers; NULL for none, or if the sum is beyond 64 bits."""
    return F.when(F.size(numbers) > 0, F.aggregate(numbers, F.lit(0).cast("bigint"), F.try_add))


def sentence_terms(sentence: str) -> list[Column]:
    """Columns for confinement, labor, restriction, forfeiture, fine, discharge and reduction."""
    text = plain_text(F.col(sentence))
    confined = r"(?<!without )confinement for "
    months = F.concat(_numbers(text, f"{confined}{NUMBER} months?"),
                      F.transform(_numbers(text, f"{confined}{NUMBER} years?"), lambda n: F.try_multiply(n, F.lit(12))))
    forfeited = rf"forfeiture of \${NUMBER} pay per month for {NUMBER} months?"
    per_month, n_months = (_numbers(text, forfeited, group) for group in (1, 2))
    days = rf"{END}[^,;]*?{START}for {NUMBER} days?"
    first = F.regexp_extract(text, f"{START}({'|'.join(DISCHARGES.values())}){END}", 1)
    discharge = F.coalesce(*(F.when(first.isin(words.split("|")), kind) for kind, words in DISCHARGES.items()))
    grade = F.regexp_extract(text, f"{START}(?:reduction|red) to e-([0-9]+){END}", 1)
    return [
        _total(months).alias("confinement_months"),
        _total(_numbers(text, f"hard labor{days}")).alias("labor_days"),
        _total(_numbers(text, f"restriction{days}")).alias("restriction_days"),
        _total(F.zip_with(per_month, n_months, F.try_multiply)).alias("forfeited_dollars"),
        _total(_numbers(text, rf"fine of \${NUMBER}")).alias("fined_dollars"),
        discharge.alias("discharge"),
        F.when(grade != "", F.concat(F.lit("E-"), grade)).alias("reduced_to"),
    ]
