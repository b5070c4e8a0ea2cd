"""Typed, keyed inputs shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from mediaspend.operators.delivery import adserver_keyed, verification_keyed
from mediaspend.operators.plan import plan_lines
from mediaspend.sources.tables import read_table


class Inputs:
    """Keyed views of one data directory, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def adserver(self) -> DataFrame:
        """Ad-server rows with codes and weeks (all rows, nothing dropped)."""
        return adserver_keyed(self.raw("adserver_daily"))

    @property
    def verification(self) -> DataFrame:
        """Verification rows with parsed dates (null when invalid), codes and weeks."""
        return verification_keyed(self.raw("verification_daily"))

    @property
    def plan(self) -> DataFrame:
        """Typed plan lines."""
        return plan_lines(self.raw("media_plan"))

    def plan_for(self, methods) -> DataFrame:
        """Typed plan lines for a report pricing ``methods``; the monthly cost
        is carried down only when CPA lines are priced."""
        return plan_lines(self.raw("media_plan"), carry_monthly_cost="CPA" in methods)
