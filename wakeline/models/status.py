"""Classify a vessel as under way, at anchor or moored from its speed and distance to the nearest port."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import plausible_speed
from wakeline.functions.status import status_class, status_label
from wakeline.operators.ports import RadiusIndex
from wakeline.session import materialize

CLASSES = ["under_way", "at_anchor", "moored"]

_FEATURES = ["speed_bin", "port_bin"]
_PORT_RADIUS_KM = 25
_FAST_KNOTS = 4
_UNKNOWN_BIN = -1
_CLASS_WEIGHT = 1_000_000
# One typical (knots, km from port) per class. Their weight is negligible, but they cover classes with no examples.
_CLASS_PROTOTYPES = {
    "under_way": (12.0, 25.0),
    "at_anchor": (0.3, 8.0),
    "moored": (0.0, 0.5),
}


def reported_class() -> Column:
    """Return the class label for a report's status code, or null if it maps to none of ``CLASSES``."""
    class_name = status_class(status_label("status_code"))
    return F.when(class_name.isin(CLASSES), class_name)


def with_features(reports: DataFrame, ports: DataFrame) -> DataFrame:
    """Add the model features: binned speed and binned distance to the nearest port."""
    with_nearest_port = RadiusIndex(ports, _PORT_RADIUS_KM).nearest(reports)
    port_km = F.coalesce("port.distance_km", F.lit(_PORT_RADIUS_KM))
    return with_nearest_port.withColumns(
        _bin_features(plausible_speed(), port_km)
    ).drop("port")


@dataclass(frozen=True)
class StatusModel:
    """Decision tree classifier with balanced class weights, since vessels are rarely at anchor."""

    tree: DecisionTreeClassificationModel

    @classmethod
    def fit(cls, reports: DataFrame) -> StatusModel:
        """Fit the model on the reports that have features and a class label.

        Binning reduces the reports to a few thousand feature combinations. Training on one weighted row per combination
        is equivalent to training on every report and needs no sampling. Integer weights make the result reproducible.
        """
        counts = (
            reports.groupBy(*_FEATURES, reported_class().alias("name")).count().dropna()
        )
        class_share = F.col("count") / F.sum("count").over(Window.partitionBy("name"))
        examples = counts.select(
            *_FEATURES, "name", F.ceil(class_share * _CLASS_WEIGHT).alias("weight")
        )
        for class_name, (knots, port_km) in _CLASS_PROTOTYPES.items():
            prototype = {
                **_bin_features(F.lit(knots), F.lit(port_km)),
                "name": F.lit(class_name),
                "weight": F.lit(1),
            }
            examples = examples.unionByName(
                reports.sparkSession.range(1, numPartitions=1)
                .withColumns(prototype)
                .drop("id")
            )
        examples = examples.withColumn(
            "label", F.array_position(F.lit(CLASSES), F.col("name")) - 1
        )
        classifier = DecisionTreeClassifier(
            maxDepth=5, maxBins=64, weightCol="weight", seed=0
        )
        return cls(classifier.fit(_assemble_features(materialize(examples))))

    def save(self, path: str) -> None:
        self.tree.save(path)

    @classmethod
    def load(cls, path: str) -> StatusModel:
        return cls(DecisionTreeClassificationModel.load(path))

    def predict(self, reports: DataFrame) -> DataFrame:
        """Add the ``predicted`` class to reports with features. The reported status is not used."""
        predicted = F.get(F.lit(CLASSES), F.col("prediction").cast("int"))
        return self.tree.transform(_assemble_features(reports)).select(
            *reports.columns, predicted.alias("predicted")
        )


def _bin_features(knots: Column, port_km: Column) -> dict[str, Column]:
    speed_bin = F.when(knots.isNull(), _UNKNOWN_BIN).otherwise(
        F.round(10 * F.least(knots, F.lit(_FAST_KNOTS)))
    )
    # The square root gives finer bins close to the port, where a few hundred metres matter.
    return dict(
        zip(
            _FEATURES,
            (speed_bin.cast("int"), F.round(10 * F.sqrt(port_km)).cast("int")),
        )
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(df)
