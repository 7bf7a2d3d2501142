"""Per-ship sessionization using keyed state.

Spark's built-in session windows emit nothing until the watermark passes, and then drop late rows. Instead, each ship's
state holds a list of its sessions, which grows by at most a few per day regardless of how often it reports.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wakeline.functions.instants import SECONDS_PER_HOUR, MICROS_PER_SECOND
from wakeline.streaming.views import CHANGE_COLUMN

# Encode timestamps as microseconds and null speeds as a sentinel so that pandas conversion does not alter them.
_SESSION_SCHEMA = (
    "first_seen bigint, last_seen bigint, n_reports bigint, max_speed double"
)
_SESSION_FIELDS = [field.split()[0] for field in _SESSION_SCHEMA.split(", ")]
_NULL_SPEED_SENTINEL = -1.0

_Session = tuple[int, int, int, float]


def compute_session_changes(
    partial_sessions_df: DataFrame, max_gap_hours: float
) -> DataFrame:
    """Merge a stream of partial sessions, emitting new or updated sessions and retracting those they replace."""
    max_gap_micros = round(max_gap_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND)

    def update_sessions(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        old_sessions = new_sessions = (
            [tuple(session) for session in state.get[0]] if state.exists else []
        )
        for pdf in pdf_iter:
            new_sessions = _merge_sessions(
                [
                    *new_sessions,
                    *zip(*(pdf[name].tolist() for name in _SESSION_FIELDS)),
                ],
                max_gap_micros,
            )
        state.update((new_sessions,))
        retractions = [
            (*key, *session, -1) for session in set(old_sessions) - set(new_sessions)
        ]
        inserts = [
            (*key, *session, 1) for session in set(new_sessions) - set(old_sessions)
        ]
        yield pd.DataFrame(
            retractions + inserts, columns=["imo", *_SESSION_FIELDS, CHANGE_COLUMN]
        )

    timestamp_columns = ("first_seen", "last_seen")
    encoded_df = partial_sessions_df.withColumns(
        {name: F.unix_micros(name) for name in timestamp_columns}
    ).fillna({"max_speed": _NULL_SPEED_SENTINEL})
    changes_df = encoded_df.groupBy("imo").applyInPandasWithState(
        update_sessions,
        f"imo bigint, {_SESSION_SCHEMA}, {CHANGE_COLUMN} int",
        f"sessions array<struct<{_SESSION_SCHEMA}>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    decoded_timestamps = {name: F.timestamp_micros(name) for name in timestamp_columns}
    return changes_df.withColumns(
        {
            **decoded_timestamps,
            "max_speed": F.nullif("max_speed", F.lit(_NULL_SPEED_SENTINEL)),
        }
    )


def _merge_sessions(
    partial_sessions: Iterable[_Session], max_gap_micros: int
) -> list[_Session]:
    sessions: list[_Session] = []
    for start, end, n_reports, max_speed in sorted(partial_sessions):
        if sessions and start - sessions[-1][1] <= max_gap_micros:
            prev_start, prev_end, prev_n_reports, prev_max_speed = sessions.pop()
            sessions.append(
                (
                    prev_start,
                    max(prev_end, end),
                    prev_n_reports + n_reports,
                    max(prev_max_speed, max_speed),
                )
            )
        else:
            sessions.append((start, end, n_reports, max_speed))
    return sessions
