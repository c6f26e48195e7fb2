"""Row predicates: restaurants, the region and the two review periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole, lower-cased category names that make a business a restaurant.
DEFAULT_CATEGORIES = ("food", "restaurants")
# Two-letter state codes of the recommendation region, matched exactly.
DEFAULT_STATES = ("NJ", "NY", "CT")
# Years (the first four characters of a review date) of the holdout period.
DEFAULT_HOLDOUT_YEARS = ("2016", "2017")


def is_restaurant(categories: Column | str = "categories", wanted: Sequence[str] = DEFAULT_CATEGORIES) -> Column:
    """True when some whole category, lower-cased, is wanted.

    No trimming: ' Restaurants' and 'Fast Food' do not match, 'FOOD' does.
    Null lists, empty lists and null elements never match.
    """
    cats = F.col(categories) if isinstance(categories, str) else categories
    wanted = [w.lower() for w in wanted]
    return F.coalesce(F.exists(cats, lambda c: F.lower(c).isin(*wanted)), F.lit(False))


def in_region(state: Column | str = "state", states: Sequence[str] = DEFAULT_STATES) -> Column:
    """Exact, case-sensitive state membership.

    A null state gives null, which filters and counts like false; the plain
    ``IN`` form is pushed down into Parquet scans.
    """
    s = F.col(state) if isinstance(state, str) else state
    return s.isin(*states)


def _starts_with_any(d: Column, prefixes: Sequence[str]) -> Column:
    cond = d.startswith(prefixes[0])
    for p in prefixes[1:]:
        cond = cond | d.startswith(p)
    return cond


def in_holdout(date: Column | str = "date", holdout_years: Sequence[str] = DEFAULT_HOLDOUT_YEARS) -> Column:
    """Date text starting with a holdout year, in any separator style.

    Null dates give null (in neither period). Prefix tests push down into
    Parquet scans and prune date-partitioned tables.
    """
    d = F.col(date) if isinstance(date, str) else date
    return _starts_with_any(d, holdout_years)


def in_history(date: Column | str = "date", holdout_years: Sequence[str] = DEFAULT_HOLDOUT_YEARS) -> Column:
    """Date text of four or more characters not starting with a holdout year.

    Later years such as 2018 count as history, as does any other text that is
    long enough; null and short dates are in neither period.
    """
    d = F.col(date) if isinstance(date, str) else date
    return (F.length(d) >= 4) & ~_starts_with_any(d, holdout_years)
