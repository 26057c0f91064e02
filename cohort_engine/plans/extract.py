"""One extract: its feeds and the event, fact, label and feature tables derived lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohort_engine.criteria import DIABETES_CRITERIA, Criteria
from cohort_engine.operators import events, features, phenotype
from cohort_engine.sources.feeds import RawFeeds, read_table
from cohort_engine.storage import table_location, write_and_read


class Extract:
    """Lazy views over the extract in ``data_dir``; nothing runs until an action."""

    def __init__(self, spark: SparkSession, data_dir: str, criteria: Criteria = DIABETES_CRITERIA):
        self.spark = spark
        self.data_dir = data_dir
        self.criteria = criteria

    def location(self, table: str) -> str:
        return table_location(self.spark, self.data_dir, table)

    def _feed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def encounters(self) -> DataFrame:
        return self._feed("encounters")

    @cached_property
    def encounter_dx(self) -> DataFrame:
        return self._feed("encounter_dx")

    @cached_property
    def lab_results(self) -> DataFrame:
        return self._feed("lab_results")

    @cached_property
    def medication_orders(self) -> DataFrame:
        return self._feed("medication_orders")

    @property
    def feeds(self) -> RawFeeds:
        """The four feeds; each is read (and its scan planned) only when first used."""
        return RawFeeds(self.encounters, self.encounter_dx, self.lab_results, self.medication_orders)

    @cached_property
    def feature_lists(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "feature_lists")

    @cached_property
    def diagnoses(self) -> DataFrame:
        return events.diagnosis_events(self.encounter_dx, self.encounters)

    @cached_property
    def medications(self) -> DataFrame:
        return events.medication_events(self.medication_orders)

    @cached_property
    def labs(self) -> DataFrame:
        return events.lab_events(self.lab_results)

    def with_written_events(self, job: str) -> "Extract":
        """The same extract with its event tables written once into the job's folder,
        for jobs that pass over the events several times."""
        written = Extract(self.spark, self.data_dir, self.criteria)
        for name in ("diagnoses", "medications", "labs"):
            setattr(written, name, write_and_read(self.spark, getattr(self, name), self.location(f"{job}/{name}")))
        return written

    @cached_property
    def facts(self) -> DataFrame:
        return phenotype.patient_facts(self.diagnoses, self.medications, self.labs, self.criteria)

    @cached_property
    def labels(self) -> DataFrame:
        return phenotype.phenotype_labels(self.facts)

    @cached_property
    def dx_features(self) -> DataFrame:
        return features.diagnosis_features(self.diagnoses)

    @cached_property
    def med_features(self) -> DataFrame:
        return features.medication_features(self.medications)

    @cached_property
    def lab_features(self) -> DataFrame:
        return features.lab_features(self.labs)

    @cached_property
    def feature_tuples(self) -> DataFrame:
        return features.feature_tuples(self.dx_features, self.lab_features, self.med_features)

    @cached_property
    def allow_lists(self) -> DataFrame:
        return features.allow_lists(self.feature_lists)

    @cached_property
    def allow_listed_tuples(self) -> DataFrame:
        return features.allow_listed_feature_tuples(
            self.dx_features, self.lab_features, self.med_features, self.allow_lists
        )
