"""What every pipeline stage needs: staged tables, the code book, the offers and the codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dimsmith.operators.lookup import CodeBook, SmallTable
from dimsmith.plans.codes import DEFAULT_CODES, WarehouseCodes
from dimsmith.sources.staging import Staging

# Run time used when a caller gives none, so that repeated runs are reproducible.
DEFAULT_RUN_TS = dt.datetime(2028, 1, 1)


class PipelineInputs:
    """Staged tables of one export, with the small lookup tables size-checked once."""

    def __init__(self, staging: Staging, codes: WarehouseCodes = DEFAULT_CODES):
        self.staging = staging
        self.spark = staging.spark
        self.codes = codes
        self._code_book: CodeBook | None = None
        self._offers: SmallTable | None = None
        self._small: dict[str, SmallTable] = {}

    def table(self, name: str) -> DataFrame:
        return self.staging.table(name)

    def optional(self, name: str) -> DataFrame:
        return self.staging.optional(name)

    @property
    def code_book(self) -> CodeBook:
        if self._code_book is None:
            self._code_book = CodeBook(self.table("gnl_code"))
        return self._code_book

    def small(self, name: str) -> SmallTable:
        """An optional lookup table, size-checked once; an absent table is known to be small."""
        if name not in self._small:
            absent = self.staging.is_absent(name)
            self._small[name] = SmallTable(self.optional(name), known_small=True if absent else None)
        return self._small[name]

    @property
    def offers(self) -> SmallTable:
        if self._offers is None:
            self._offers = SmallTable(self.table("prod_ofr"))
        return self._offers


def inputs(spark: SparkSession, staging_dir: str, codes: WarehouseCodes = DEFAULT_CODES) -> PipelineInputs:
    """Inputs read from a folder of ``<table>.parquet`` staging exports."""
    return PipelineInputs(Staging(spark, root=staging_dir), codes)
