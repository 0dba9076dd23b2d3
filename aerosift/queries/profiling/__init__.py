"""Data profiling of the raw layer before cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerosift.functions.cells import DATE_FORMATS
from aerosift.model import ENTITIES
from aerosift.queries import AS_OF
from aerosift.sources.tables import TableFolder
from aerosift.sources.warehouse import Warehouse

# Date formats used by branch offices, in order of precedence.
BRANCH_DATE_FORMATS = (*DATE_FORMATS, "dd/MM/yyyy", "MMM d yyyy", "yyyyMMdd")
