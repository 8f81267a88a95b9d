"""As-of join: match each event to the version of its key in effect at the event time."""

from pyspark.sql import DataFrame

from ledgersift.functions.dates import to_date
from ledgersift.operators.frames import summarise, union_all
from ledgersift.operators.joins import lookup


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Join each event to the latest version effective at or before its time. Unmatched events get nulls.

    ``versions`` must have at most one row per key and time. A range join would pair every event with
    every version of its key, and a window partitioned by key alone would sort a hot key in one task.
    Instead, distinct event times are unioned with the versions and partitioned by key and day. Each
    day's opening version is forward-filled from earlier days by a window over one row per key and day.
    """
    version_cols = ", ".join(name for name in versions.columns if name != key)
    changes = versions.where(f"{version_time} IS NOT NULL").selectExpr(
        key,
        f"{to_date(version_time)} AS _day",
        f"{version_time} AS _time",
        f"struct({version_cols}) AS _version",
    )
    distinct_times = (
        events.selectExpr(
            key, f"{to_date(event_time)} AS _day", f"{event_time} AS _time"
        )
        .dropna()
        .distinct()
    )
    timeline = union_all([changes, distinct_times], fill_missing=True)

    closing_versions = summarise(
        timeline,
        [key, "_day"],
        _closing="max_by(_version, IF(_version IS NULL, NULL, _time))",
    )
    prior_days_window = f"PARTITION BY {key} ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    opening_versions = closing_versions.selectExpr(
        key, "_day", f"last(_closing, true) OVER ({prior_days_window}) AS _version"
    ).dropna()

    intraday_window = f"PARTITION BY {key}, _day ORDER BY _time NULLS FIRST, _version IS NULL ROWS UNBOUNDED PRECEDING"
    effective_versions = (
        union_all([timeline, opening_versions], fill_missing=True)
        .selectExpr("*", f"last(_version, true) OVER ({intraday_window}) AS _in_force")
        .where("_version IS NULL")
        .selectExpr(key, f"_time AS {event_time}", "_in_force.*")
    )
    return lookup(events, effective_versions, [key, event_time])
