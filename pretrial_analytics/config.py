"""Run parameters of the at-liberty analysis.

Every literal that shapes a result lives here, so that a run can be repeated
for another period, borough or threshold without touching the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime

# Release statuses under which a defendant leaves arraignment at liberty, in
# the order the reports list them.
RELEASE_STATUSES = (
    "Bail",
    "Bail With Curfew",
    "ROR",
    "ROR With Curfew",
    "Supervised Release",
    "Intensive Community Monitoring",
    "Parole",
)

# Case categories from most to least serious; the reports list them in this order.
CATEGORY_ORDER = (
    "Violent Felony",
    "Non-Violent Felony",
    "Misdemeanor",
    "Violation/Infraction",
    "Unknown",
)

# Seal codes that void an arrest record.
SEALED_CODES = ("1", "2", "3", "4", "5", "6", "V")

# Borough letters of the feed.
BOROUGHS = ("B", "K", "M", "Q", "S")

# Inclusive bail bands in dollars; amounts outside every band, including the
# cents between two bands, read as no bail set.
BAIL_BANDS = (
    ("2-500", 2, 500),
    ("501-1000", 501, 1000),
    ("1001-2500", 1001, 2500),
    ("2501-5000", 2501, 5000),
    ("5001-7500", 5001, 7500),
    ("7501-10000", 7501, 10000),
)
BAIL_OVER_LABEL = "Over 10000"
BAIL_OVER_FROM = 10000
NO_BAIL_LABEL = "No Bail Set"
# Bail bands in the order the reports list them: dollar bands, the open top
# band, then no bail set.
BAND_ORDER = tuple(label for label, _, _ in BAIL_BANDS) + (BAIL_OVER_LABEL, NO_BAIL_LABEL)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one analysis run.

    ``as_of`` closes cases that are still pending and labels its year as
    unfinished. It defaults to the snapshot date of the analysed data; pass
    ``as_of=date.today()`` for a live run.
    """

    start: date = date(2018, 1, 1)
    as_of: date = date(2021, 8, 1)
    catalog_retired_by: datetime = datetime(2018, 1, 8)
    sealed_codes: tuple[str, ...] = SEALED_CODES
    release_statuses: tuple[str, ...] = RELEASE_STATUSES
    category_order: tuple[str, ...] = CATEGORY_ORDER
    focus_borough: str = "M"
    boroughs: tuple[str, ...] = BOROUGHS
    repeat_threshold: int = 4
    top_n: int = 5
    burglary_pattern: str = "PL 14025"
    gun_pattern: str = "265."
    charge_list_max_chars: int = 2000
    # A charge slot whose attempt flag is missing is dropped unless this is set,
    # in which case the flag reads as 0.
    null_attempt_as_zero: bool = False
    # Width in days of the time bins that split each person's arrests and
    # cases in the interval join; 0 picks a width from start and as_of.
    interval_bin_days: int = 0
    # Salts of every person in joins on the person id when ``hot_key_rows`` is 0.
    salt_buckets: int = 16
    # Rows of one person that a join on the person id gives to one task (the
    # interval join counts per person and time bin). A person with more rows
    # is spread over as many tasks as that takes. With 0 the interval join
    # relies on its time bins alone and the other joins salt every person.
    hot_key_rows: int = 200_000

    def with_(self, **changes) -> RunConfig:
        return replace(self, **changes)

    @property
    def bin_days(self) -> int:
        """Bin width of the interval join: about 64 bins between start and as_of."""
        if self.interval_bin_days > 0:
            return self.interval_bin_days
        span = max((self.as_of - self.start).days, 1)
        return max(7, span // 64)
