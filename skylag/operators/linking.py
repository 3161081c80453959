"""Link each departure to the inbound flight most likely to supply its aircraft.

The inbound is the latest scheduled arrival on the same lane (hub, remote airport, airline and
cargo class) whose scheduled and actual times both fall within a lookback window (`band`) before
the scheduled departure. This differs from a standard as-of join: if the nearest arrival's actual
time is outside the window, an older arrival is selected.

Departures are never joined to all their candidates. Each arrival is eligible for one interval of
minutes, and a running maximum forward-fills it from the start of that interval. An early arrival
may expire before others that it outranks, so time is split into buckets of half a lookback window.
Such an arrival is forward-filled only up to its last bucket, then back-filled through that bucket
from its last eligible minute.

Flights are repartitioned once by route and linked within each partition. Skewed routes are first
aggregated to one row per lane and minute, and the matches are joined back to their departures.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.flights import all_not_null
from skylag.functions.times import to_epoch_minute
from skylag.operators.joins import heavy_keys, skew_aware_lookup
from skylag.runtime import compute_task_count

# Named from the departure side; origin and destination are swapped for arrivals.
LINK_KEY = ("origin", "destination", "airline", "cargo")

# The forward sweep restarts after this many buckets to keep window partitions small.
_BUCKETS_PER_SWEEP = 32

_FORWARD_MARKER_TYPES = ("not_early", "to_even_cell", "to_odd_cell", "brief")


@dataclass(frozen=True)
class LookbackWindow:
    """Inclusive range of minutes by which an inbound may precede the scheduled departure."""

    shortest: int
    longest: int

    def __post_init__(self) -> None:
        if not 0 <= self.shortest <= self.longest:
            raise ValueError(
                f"not a band of minutes: {self.shortest} to {self.longest}"
            )

    @property
    def reach_days(self) -> int:
        """Number of calendar days after its scheduled date that an arrival can remain eligible."""
        return math.ceil(self.longest / (24 * 60))

    @property
    def cell_minutes(self) -> int:
        """Width, in minutes, of the time buckets used for matching."""
        return (self.longest - self.shortest) // 2 + 1


# Standard: 15 minutes to 7.5 days. Narrow: 30 minutes to 7 days.
STANDARD_LOOKBACK = LookbackWindow(15, 10_800)
NARROW_LOOKBACK = LookbackWindow(30, 10_080)


def link_inbound(
    departures: DataFrame,
    arrivals: DataFrame,
    band: LookbackWindow = STANDARD_LOOKBACK,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `scheduled_arrival`, `actual_arrival` and `arrival_flight_num` to every departure.

    All three are null if no arrival matches. Ties are broken by greatest flight number, then by
    latest actual time. Times are whole minutes. Flights are linked only if they also match on
    the `within` columns.
    """

    def link_skewed_routes(
        skewed_departures: DataFrame, skewed_arrivals: DataFrame
    ) -> DataFrame:
        slots = find_slot_inbounds(
            skewed_departures, skewed_arrivals, band, within
        ).dropna(subset=["inbound"])
        return join_slots(skewed_departures, slots, within)

    return flatten_inbound(
        link_routes(departures, arrivals, band, within, link_skewed_routes)
    )


def link_routes(
    departures: DataFrame,
    arrivals: DataFrame,
    band: LookbackWindow,
    within: Sequence[str],
    skew_handler: Callable[[DataFrame, DataFrame], DataFrame],
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the `inbound` struct to departures and apply `postprocess` while partitioned by route.

    Departures and arrivals on routes too large for one task are passed to `skew_handler` instead,
    which must add the same columns. Both inputs are read more than once.
    """
    route_keys = [*within, "origin", "destination"]
    outbound_hash = F.xxhash64(*route_keys)
    inbound_hash = F.xxhash64(*within, "destination", "origin")
    routes_df = departures.select(outbound_hash.alias("route")).union(
        arrivals.select(inbound_hash)
    )
    num_partitions = compute_task_count(routes_df)
    skewed_hashes = heavy_keys(routes_df, F.col("route"), num_partitions)

    lane = [*within, *LINK_KEY]
    non_key_columns = [name for name in departures.columns if name not in lane]
    outbound_df = _with_minute(
        departures.filter(~outbound_hash.isin(skewed_hashes))
    ).select(
        *lane,
        "minute",
        F.lit(True).alias("wanted"),
        F.struct(*non_key_columns).alias("departure"),
    )
    intervals_df = _eligibility_intervals(
        arrivals.filter(~inbound_hash.isin(skewed_hashes)), band, lane
    )
    flights = intervals_df.unionByName(
        outbound_df, allowMissingColumns=True
    ).repartition(num_partitions, *route_keys)
    matches_df = _winners(
        _presort_partitions(_build_eligibility_markers(flights, band), lane),
        band,
        ["lane_hash", *lane],
    )
    linked_df = matches_df.select(*lane, "departure.*", "inbound").select(
        *departures.columns, "inbound"
    )
    if not skewed_hashes:
        return postprocess(linked_df)
    skewed_linked_df = skew_handler(
        departures.filter(outbound_hash.isin(skewed_hashes)),
        arrivals.filter(inbound_hash.isin(skewed_hashes)),
    )
    return postprocess(linked_df).unionByName(skewed_linked_df)


def find_slot_inbounds(
    departures: DataFrame,
    arrivals: DataFrame,
    band: LookbackWindow,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per *slot* (lane and departure `minute`) with its `inbound` struct or null.

    A slot's airline may be null. Departures with a missing route or time have no slot.
    """
    lane = [*within, *LINK_KEY]
    valid_departures = _with_minute(departures).filter(
        all_not_null("minute", "origin", "destination")
    )
    slot_keys_df = valid_departures.select("minute", *lane, F.lit(True).alias("wanted"))
    flights = _eligibility_intervals(arrivals, band, lane).unionByName(
        slot_keys_df, allowMissingColumns=True
    )
    # Intervals with the same start may have different ends, so aggregate `ending` at its end minute.
    end_minute = F.col("ending.until")
    marker_minutes = F.when(end_minute.isNull(), F.array("minute")).otherwise(
        F.array("minute", end_minute)
    )
    timeline_df = (
        _build_eligibility_markers(flights, band)
        .withColumn("minute", F.explode(marker_minutes))
        .withColumn("ending", F.when(end_minute == F.col("minute"), F.col("ending")))
        .groupBy("minute", *lane)
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*_FORWARD_MARKER_TYPES, "ending", "wanted")
            )
        )
    )
    return _winners(timeline_df, band, lane).select(*lane, "minute", "inbound")


def join_slots(
    departures: DataFrame, slots: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left-join departures to `slots` on the slot key. This is the departures' only shuffle."""
    slot_keys = ["minute", *within, *LINK_KEY]
    keyed_departures, keyed_slots = (
        df.withColumn("slot", F.struct(*slot_keys))
        for df in (_with_minute(departures), slots)
    )
    return skew_aware_lookup(
        keyed_departures, keyed_slots.drop(*slot_keys), ["slot"]
    ).drop("slot", "minute")


def flatten_inbound(linked_df: DataFrame) -> DataFrame:
    """Replace the `inbound` struct with the three columns that `link_inbound` adds."""
    return linked_df.withColumns(
        {
            "scheduled_arrival": F.col("inbound.scheduled_arrival"),
            "actual_arrival": F.col("inbound.actual_arrival"),
            "arrival_flight_num": F.col("inbound.flight_num"),
        }
    ).drop("inbound")


def _with_minute(departures: DataFrame) -> DataFrame:
    return departures.withColumn(
        "minute", to_epoch_minute(F.col("scheduled_departure"))
    )


def _time_bucket(minute: Column, band: LookbackWindow) -> Column:
    return F.floor(minute / band.cell_minutes)


def _sweep_start(minute: Column, band: LookbackWindow) -> Column:
    return minute - F.pmod(minute, _BUCKETS_PER_SWEEP * band.cell_minutes)


def _eligibility_intervals(
    arrivals: DataFrame, band: LookbackWindow, lane: list[str]
) -> DataFrame:
    """Compute the interval, from `minute` to `last`, in which each arrival can match a departure."""
    time_columns = "scheduled_arrival", "actual_arrival"
    return (
        arrivals.withColumns(
            {"origin": F.col("destination"), "destination": F.col("origin")}
        )
        .filter(all_not_null(*lane, "scheduled_arrival"))
        .select(
            *lane,
            F.struct("scheduled_arrival", "flight_num", "actual_arrival").alias(
                "inbound"
            ),
            (to_epoch_minute(F.greatest(*time_columns)) + band.shortest).alias(
                "minute"
            ),
            (to_epoch_minute(F.least(*time_columns)) + band.longest).alias("last"),
        )
    )


def _build_eligibility_markers(flights: DataFrame, band: LookbackWindow) -> DataFrame:
    """Convert each eligibility interval to markers valid through `until`. Departures pass through.

    Forward markers are split into types so that, of two active markers of the same type, the
    higher-ranked one never expires first:

    * An arrival that is not early expires based on its scheduled time, which is also its rank.
    * An early arrival is active up to its last bucket, and its `ending` marker covers the rest.
      That bucket is at most two ahead, so active markers of the same parity all share it.
    * For an arrival early by half the lookback window or more, the interval may start and end in
      one bucket. Such an interval gets one `brief` marker per minute.

    Any other interval remains a single row unless it extends into the next sweep.
    """

    def build_marker(condition: Column, until: Column) -> Column:
        return F.when(condition, F.struct(until.alias("until"), "inbound"))

    start = F.col("minute")
    end = F.col("last")
    is_single_bucket = F.col("is_brief")
    before_schedule = F.col("inbound.actual_arrival") < F.col(
        "inbound.scheduled_arrival"
    )
    # An empty interval is treated as not early, which gives it one already expired marker.
    is_early = F.coalesce(before_schedule & (start <= end), F.lit(False))
    needs_backfill = is_early & ~is_single_bucket
    last_bucket = _time_bucket(end, band)
    sweep_start = _sweep_start(end, band)
    marker_minutes = F.when(is_single_bucket, F.sequence(start, end)).when(
        sweep_start > start, F.array(start, sweep_start)
    )
    forward_fill_end = last_bucket * band.cell_minutes - 1
    markers = {
        "not_early": build_marker(end.isNotNull() & ~is_early, end),
        "to_even_cell": build_marker(
            needs_backfill & (last_bucket % 2 == 0), forward_fill_end
        ),
        "to_odd_cell": build_marker(
            needs_backfill & (last_bucket % 2 != 0), forward_fill_end
        ),
        "brief": build_marker(is_single_bucket, F.col("repeat")),
        "ending": build_marker(needs_backfill, end),
    }
    return (
        flights.withColumn(
            "is_brief", is_early & (_time_bucket(start, band) == last_bucket)
        )
        .withColumn("repeat", F.explode_outer(marker_minutes))
        .withColumns(markers | {"minute": F.coalesce("repeat", "minute")})
        .drop("inbound", "last", "is_brief", "repeat")
    )


def _presort_partitions(timeline_df: DataFrame, lane: list[str]) -> DataFrame:
    """Add `lane_hash` and sort within partitions by it and `minute`, packed into a single long.

    One numeric key sorts much faster than several strings, and a window keyed first by `lane_hash`
    then receives nearly sorted input. The window still separates lanes whose hashes collide.
    """
    sort_key = F.shiftleft("lane_hash", 32) + F.pmod("minute", F.lit(2**32))
    return timeline_df.withColumn(
        "lane_hash", F.hash(*lane).cast("long")
    ).sortWithinPartitions(sort_key)


def _winners(
    timeline_df: DataFrame, band: LookbackWindow, lane: list[str]
) -> DataFrame:
    """Return each departure (`wanted`) row with the best arrival eligible at its minute, if any."""
    minute = F.col("minute")
    is_departure = F.col("wanted")
    running_window = Window.rowsBetween(Window.unboundedPreceding, 0)
    # Within a minute, markers sort before departure rows in both directions.
    forward_window = running_window.partitionBy(
        *lane, _sweep_start(minute, band)
    ).orderBy(minute, is_departure)
    backward_window = running_window.partitionBy(
        *lane, _time_bucket(minute, band)
    ).orderBy(minute.desc(), is_departure)
    eligible_inbounds = [
        F.when(F.col(name)["until"] >= minute, F.col(name)["inbound"])
        for name in _FORWARD_MARKER_TYPES
    ]
    return (
        timeline_df.withColumns(
            {name: F.max(name).over(forward_window) for name in _FORWARD_MARKER_TYPES}
        )
        .filter(is_departure | F.col("ending").isNotNull())
        .withColumn("inbound", F.when(is_departure, F.greatest(*eligible_inbounds)))
        .withColumn("minute", F.coalesce("ending.until", minute))
        .withColumn(
            "inbound",
            F.greatest("inbound", F.max("ending.inbound").over(backward_window)),
        )
        .filter(is_departure)
    )
