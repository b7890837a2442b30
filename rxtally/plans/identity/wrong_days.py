"""Find visits and bookings that match on patient but not on date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    unix_date,
    when,
)

from rxtally.operators.bookings import PATIENT_DAY_KEY
from rxtally.operators.grouping import READ_ORDER
from rxtally.operators.matching import (
    get_unmatched_days,
    with_adjacent_bookings,
    with_adjacent_days,
)
from rxtally.operators.prescriptions import finished, unfinished
from rxtally.operators.reconciliation import Reconciliation
from rxtally.rules import DEFAULT_RUN_DATE


def find_visits_booked_on_other_days(recon: Reconciliation) -> DataFrame:
    """Return visits from today onward whose patient has active bookings only on other days."""
    visits = recon.visits.select(*READ_ORDER, "department", "unit", *PATIENT_DAY_KEY)
    visits = with_adjacent_bookings(unfinished(visits, recon.today), recon.active)
    has_other_day = isnotnull("earlier") | isnotnull("later")
    return visits.filter(~col("same_day") & has_other_day).select(
        *READ_ORDER,
        "department",
        "unit",
        *PATIENT_DAY_KEY,
        col("earlier.day").alias("last_booked"),
        col("later.day").alias("next_booked"),
    )


def find_closest_bookings(recon: Reconciliation) -> DataFrame:
    """Join each non-compliant visit to its patient's closest active booking (earlier on a tie)."""
    visits = recon.finished_visits.select(*READ_ORDER, "unit", *PATIENT_DAY_KEY)
    visits = with_adjacent_bookings(visits, recon.active, "cabinet")
    later_is_closer = datediff("later.day", "day") < datediff("day", "earlier.day")
    closest = coalesce(when(later_is_closer, col("later")), "earlier", "later")
    return visits.filter(~col("same_day")).select(
        *READ_ORDER,
        "unit",
        *PATIENT_DAY_KEY,
        closest["day"].alias("booked_day"),
        closest["cabinet"].alias("cabinet"),
        datediff(closest["day"], "day").alias("offset_days"),
    )


def find_unused_bookings(recon: Reconciliation) -> DataFrame:
    """Return past active bookings that have no same-day prescription, with the next visit date."""
    bookings = with_adjacent_days(finished(recon.active, recon.today), recon.lines)
    next_visit_day = col("later.day").alias("next_visit_day")
    unused = bookings.filter(~col("same_day"))
    return unused.select(*PATIENT_DAY_KEY, "site", "cabinet", "slot_ts", next_visit_day)


def pair_nearby_days(unmatched_days: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Match visits and bookings from `get_unmatched_days` one-to-one: closest, then earliest.

    The greedy matching does not iterate over pairs. All windows share one shuffle by patient, and
    each patient has at most one row per calendar day.
    """
    days = unmatched_days.repartition("patient").withColumn(
        "partner", lit(None).cast("date")
    )
    for days_apart in range(1, max_days_apart + 1):
        days = _pair_at_distance(days, days_apart)
    return days.filter(~col("prescribed") & isnotnull("partner")).select(
        "patient",
        col("partner").alias("visit_day"),
        col("day").alias("booked_day"),
        "cabinet",
    )


def missing_booking_blind_spot(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List today's visits that the missing-booking report omits but that will be non-compliant."""
    return find_visits_booked_on_other_days(Reconciliation.load(spark, data_dir, today))


def nearest_active_booking(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the closest booking for each non-compliant visit, to detect misdated bookings."""
    return find_closest_bookings(Reconciliation.load(spark, data_dir, today))


def attended_without_prescription(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the reverse reconciliation: list attended bookings with no same-day prescription."""
    return find_unused_bookings(Reconciliation.load(spark, data_dir, today))


def misdated_booking_pairs(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List unmatched visits that have an unused booking within three days, for manual review."""
    recon = Reconciliation.load(spark, data_dir, today)
    return pair_nearby_days(
        finished(get_unmatched_days(recon.lines, recon.active), today)
    )


def _pair_at_distance(days: DataFrame, days_apart: int) -> DataFrame:
    """Set `partner` on unpaired visits and bookings that are exactly `days_apart` days apart.

    These rows form chains of alternating visits and bookings. Greedily taking the earliest pair
    is equivalent to pairing a chain's first row with its second, its third with its fourth, etc.
    """
    day = col("day")
    is_unpaired = isnull("partner")
    chain_window = Window.partitionBy("patient", "lane").orderBy(day)
    continues_chain = (datediff(day, lag(day).over(chain_window)) == days_apart) & (
        lag("prescribed").over(chain_window) != col("prescribed")
    )
    chain_start = F.max(when(~col("is_chained"), day)).over(chain_window)
    is_second_in_pair = datediff(day, chain_start) % (2 * days_apart) != 0
    partner_day = when(is_second_in_pair, date_sub(day, days_apart)).when(
        lead("is_chained").over(chain_window), date_add(day, days_apart)
    )
    return (
        days.withColumn(
            "lane", when(is_unpaired, pmod(unix_date(day), lit(days_apart)))
        )
        .withColumn("is_chained", is_unpaired & continues_chain.eqNullSafe(True))
        .withColumn("partner", coalesce("partner", partner_day))
        .drop("lane", "is_chained")
    )
