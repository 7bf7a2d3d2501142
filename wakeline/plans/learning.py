"""Machine learning jobs on the position history. Predictive jobs use a time-based train/test split."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import is_valid_position
from wakeline.models import (
    arrival,
    behaviour,
    hulls,
    lanes,
    next_port,
    positions,
    routes,
    status,
    traffic,
)
from wakeline.operators.timeline import filter_timed_rows
from wakeline.operators.tracks import to_line_features, from_line_features
from wakeline.plans import inputs
from wakeline.session import materialize, resolve_output_dir
from wakeline.sources.stores import VersionStore, publish

log = logging.getLogger(__name__)

# Example train/test cutoffs. The CLI has no defaults for these arguments.
REPORTS_CUTOFF = datetime(2025, 3, 28, tzinfo=UTC)
HISTORY_CUTOFF = datetime(2025, 3, 16, tzinfo=UTC)
TRAFFIC_FIRST_DAY = date(2025, 3, 1)
TRAFFIC_LAST_DAY = date(2025, 3, 18)


def infer_status(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = REPORTS_CUTOFF,
) -> DataFrame:
    """Train and save a status classifier (under way, at anchor, moored), then score reports from ``cutoff`` on.

    Crews forget to set their status, and the current port depends on it. The only features are speed and distance
    to the nearest port. Returns both the predicted and the reported class.
    """
    valid_df = filter_timed_rows(
        inputs.read_reports(spark, data_dir, costly=True).filter(is_valid_position())
    )
    features_df = status.with_features(valid_df, inputs.ports(spark, data_dir))
    model_store = _get_model_store(spark, out, "status")
    model_store.add(
        status.StatusModel.fit(features_df.filter(F.col("event_time") < cutoff)).save
    )
    scored_df = status.StatusModel.load(model_store.current()).predict(
        features_df.filter(F.col("event_time") >= cutoff)
    )
    return scored_df.select(
        "imo",
        "time_stamp",
        "latitude",
        "longitude",
        status.reported_class().alias("reported"),
        "predicted",
    )


def predict_arrival(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Train and save a model of hours to the next port, then score under-way observations from ``cutoff`` on.

    Only observations followed by a port call within 72 hours are used, so each prediction can be compared with the
    actual hours. Predictions use no data reported after the observation.
    """
    examples_df = materialize(
        arrival.build_arrival_examples(inputs.load_timeline(spark, data_dir))
    )
    model_store = _get_model_store(spark, out, "arrival")
    model_store.add(
        arrival.ArrivalModel.fit(examples_df.filter(F.col("arrived_at") < cutoff)).save
    )
    scored_df = arrival.ArrivalModel.load(spark, model_store.current()).predict(
        examples_df.filter(F.col("event_time") >= cutoff)
    )
    return scored_df.select("imo", "event_time", "actual_hours", "predicted_hours")


def predict_next_port(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Train and save a next-port model, then score every departure from ``cutoff`` on.

    At departure, the declared destination is usually still the current port, so the model relies on the voyage
    history of the ship and the fleet. Returns both the predicted and the actual port.
    """
    departures_df = materialize(
        next_port.build_departures(inputs.load_timeline(spark, data_dir))
    )
    model_store = _get_model_store(spark, out, "next_port")
    model_store.add(
        next_port.NextPortModel.fit(
            departures_df.filter(F.col("arrived_at") < cutoff)
        ).save
    )
    scored_df = next_port.NextPortModel.load(spark, model_store.current()).predict(
        departures_df.filter(F.col("departed_at") >= cutoff)
    )
    return scored_df.select(
        "imo",
        "departed_at",
        "from_port",
        F.col("to_port").alias("actual_port"),
        "predicted_port",
    )


def predict_positions(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Train and save a model of future positions for moving ships, then score their points from ``cutoff`` on.

    This lets the map place ships that have stopped reporting. Only points with a target point 6 to 12 hours later are
    used, so each prediction can be compared with the actual position. Predictions use only the target's timestamp.
    """
    timeline = inputs.load_timeline(spark, data_dir)
    examples_df = materialize(positions.build_position_examples(timeline))
    train_history_df = timeline.rows.filter(F.col("event_time") < cutoff)
    model_store = _get_model_store(spark, out, "positions")
    model_store.add(
        positions.PositionModel.fit(
            examples_df.filter(F.col("target_time") < cutoff), train_history_df
        ).save
    )
    scored_df = positions.PositionModel.load(spark, model_store.current()).predict(
        examples_df.filter(F.col("event_time") >= cutoff)
    )
    actual_cols = (
        F.col("actual")[axis].alias(f"actual_{axis}")
        for axis in ("latitude", "longitude")
    )
    return scored_df.select(
        "imo",
        "event_time",
        "target_time",
        *actual_cols,
        "predicted_latitude",
        "predicted_longitude",
    )


def forecast_port_traffic(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRAFFIC_FIRST_DAY,
    last_day: date = TRAFFIC_LAST_DAY,
    days_ahead: int = 3,
) -> DataFrame:
    """Forecast each port's traffic for the days after ``last_day`` and return it with the actual counts.

    Traffic is the number of distinct ships moored or at anchor in a port on a UTC date. The forecast uses no data
    after ``last_day``. If no port had traffic in the training period, logs a warning and returns no rows.
    """
    if last_day < first_day or days_ahead < 1:
        raise ValueError("Needs at least one day to learn from and one to forecast.")
    daily_traffic_df = materialize(
        traffic.count_daily_traffic(inputs.history(spark, data_dir))
    )
    if daily_traffic_df.filter(F.col("day").between(first_day, last_day)).isEmpty():
        log.warning(
            "No port had traffic from %s to %s, so there is nothing to forecast.",
            first_day,
            last_day,
        )
    return (
        traffic.forecast_traffic(daily_traffic_df, first_day, last_day, days_ahead)
        .join(daily_traffic_df, ["port", "day"], "left")
        .select(
            "port",
            "day",
            F.coalesce("n_vessels", F.lit(0)).alias("actual_vessels"),
            "forecast_vessels",
        )
    )


def cluster_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ships by behaviour to separate fast ferries, slow workboats and mostly stationary ships.

    These AIS reports do not include a ship type. Six clusters are fitted on the fractions of time moored and at
    anchor, the cruising speed and the number of ports.
    """
    return behaviour.cluster_profiles(
        behaviour.build_ship_profiles(inputs.history(spark, data_dir))
    )


def score_route_anomalies(
    spark: SparkSession, data_dir: str, min_voyages: int = 3, anomaly_score: float = 3.0
) -> DataFrame:
    """Score every voyage by its deviation from the typical route between its two ports.

    Returns the mean and maximum offset in km, and a score normalized by the typical variation. A route with too few
    voyages falls back to those in the opposite direction, then to the great circle; ``basis`` names the baseline
    used. A voyage without a usable track has no score or anomaly flag.
    """
    return routes.score_voyages(
        inputs.load_timeline(spark, data_dir), min_voyages, anomaly_score=anomaly_score
    )


def export_shipping_lanes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    step_degrees: float = 0.25,
    min_passages: int = 2,
) -> DataFrame:
    """Export shipping lanes as GeoJSON centre lines with width and traffic, and return them as read back.

    Lanes are derived from the trails of all ships under way, whether or not they call at a port. Segments shared by
    several routes form one lane with their combined traffic, and each direction is a separate lane.
    """
    features_df = to_line_features(
        lanes.find_lanes(
            inputs.load_timeline(spark, data_dir), step_degrees, min_passages
        )
    )
    return from_line_features(
        publish(
            features_df,
            f"{resolve_output_dir(spark, out, 'lanes')}/lanes",
            file_format="json",
        )
    )


def split_shared_imo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each position to a hull, separating ships that transmit the same IMO number concurrently.

    A shared IMO number looks like one ship jumping back and forth, which corrupts its distances, port calls and trail.
    Grouping by ``imo`` and ``hull_no`` gives one track per hull. Outliers are left unassigned.
    """
    return hulls.split_hulls(inputs.load_timeline(spark, data_dir))


def _get_model_store(spark: SparkSession, out: str | None, name: str) -> VersionStore:
    return VersionStore(spark, f"{resolve_output_dir(spark, out, name)}/model")
