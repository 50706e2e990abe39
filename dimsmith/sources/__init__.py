"""Staging sources and warehouse sinks."""

from dimsmith.sources.sinks import BucketedTable, LandingTable, Warehouse, run_tag, shared_folder
from dimsmith.sources.staging import JdbcPartitioning, Staging, StagingSchemaError, check_schema

__all__ = [
    "BucketedTable",
    "JdbcPartitioning",
    "LandingTable",
    "Staging",
    "StagingSchemaError",
    "Warehouse",
    "check_schema",
    "run_tag",
    "shared_folder",
]
