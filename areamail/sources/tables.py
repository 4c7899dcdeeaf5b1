"""Reading the input tables with declared schemas.

Each table is one Parquet file or folder named ``<table>.parquet`` in the
folder the caller passes. Reading is lazy: Catalyst prunes columns and pushes
filters into the scan of whatever a job actually uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from areamail import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, read with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class MemberTables:
    """The job's input tables as lazy DataFrames."""

    enrollment: DataFrame
    member_info: DataFrame
    member_status: DataFrame
    spans: DataFrame
    txns: DataFrame
    plans: DataFrame
    counties: DataFrame
    states: DataFrame
    service_area: DataFrame
    materials: DataFrame
    addresses: DataFrame
    receipts: DataFrame | None = None

    def replace(self, **changes) -> "MemberTables":
        values = dict(self.__dict__)
        values.update(changes)
        return MemberTables(**values)


# Attribute name of each table in MemberTables.
_ATTRIBUTES = {
    "enrollment": "enrollment",
    "member_info": "member_info",
    "member_status": "member_status",
    "enrollment_spans": "spans",
    "enrollment_txns": "txns",
    "plan_pbp": "plans",
    "scc_counties": "counties",
    "state_counties": "states",
    "service_area": "service_area",
    "materials": "materials",
    "member_addresses": "addresses",
    "mail_receipts": "receipts",
}


def read_member_tables(spark: SparkSession, folder: str, with_receipts: bool = False) -> MemberTables:
    """All tables of the job from ``folder``."""
    frames = {}
    for table, attribute in _ATTRIBUTES.items():
        if table == "mail_receipts" and not with_receipts:
            continue
        frames[attribute] = read_table(spark, folder, table)
    return MemberTables(**frames)
