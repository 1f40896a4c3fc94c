"""Access to the input tables, each stored as ``<name>.parquet`` under one directory."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskweave.network.model import RiskModel
from riskweave.operators.graph import links
from riskweave.operators.scaling import Scaler
from riskweave.operators.transfers import parse_transfers


@dataclass
class Tables:
    """The input tables in a directory, each loaded lazily on first access."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def raw_transfers(self) -> DataFrame:
        return self.read("transfers")

    @cached_property
    def transfers(self) -> DataFrame:
        """Parsed and flagged transfers that have both a sender and a payee."""
        return parse_transfers(self.raw_transfers)

    @cached_property
    def links(self) -> DataFrame:
        """Distinct undirected edges between accounts with at least one transfer."""
        return links(self.raw_transfers)

    @cached_property
    def registrations(self) -> DataFrame:
        return self.read("registrations")

    @cached_property
    def alerts(self) -> DataFrame:
        return self.read("alerts")

    @cached_property
    def targets(self) -> DataFrame:
        return self.read("targets")

    @cached_property
    def saved_features(self) -> DataFrame:
        return self.read("saved_features")

    @cached_property
    def saved_scaler(self) -> DataFrame:
        return self.read("saved_scaler")

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.from_table(self.saved_scaler)

    @cached_property
    def model(self) -> RiskModel:
        return RiskModel.from_table(self.read("saved_model"))
