"""Derive clean and gold tables from the raw layer for queries that do not persist them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aerosift.concurrency import map_concurrently, run_concurrently
from aerosift.model import ENTITIES
from aerosift.plans import gold
from aerosift.plans.cleaning import CleaningPlan
from aerosift.sources.scratch import materialize_as_parquet
from aerosift.sources.tables import TableFolder, Tables


class Layers(Mapping[str, DataFrame]):
    """Mapping of source tables plus clean and gold tables planned lazily on first access.

    A derived table is recomputed by every plan that reads it unless materialized with ``keep``.
    See ``CleaningOptions`` for the supported options.
    """

    def __init__(
        self, spark: SparkSession, source_tables: Tables, **options: object
    ) -> None:
        self._spark = spark
        self._given = source_tables
        self._derived: dict[str, DataFrame] = {}
        self.cleaning = CleaningPlan(source_tables, **options)
        self._recipes: dict[str, Callable[[], DataFrame]] = {
            **{
                entity.clean_table: partial(self.cleaning.accepted, entity)
                for entity in ENTITIES
            },
            "dim_flights": lambda: gold.dim_flights(self["clean_flights"]),
            "dim_passengers": lambda: gold.dim_passengers(self["clean_passengers"]),
            "booking_payment_summary": lambda: gold.booking_payment_summary(
                self["clean_bookings"], self._totals()
            ),
            "fact_bookings": self.fact_bookings,
        }

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str, **options: object) -> Layers:
        return cls(spark, TableFolder(spark, folder), **options)

    @classmethod
    def without_amounts(cls, spark: SparkSession, folder: str) -> Layers:
        """Skip payment imputation to speed up queries that do not use payment amounts or methods."""
        return cls.of_folder(spark, folder, fill_payments=False)

    @classmethod
    def for_reports(
        cls, spark: SparkSession, source: Tables | str, *tables_to_materialize: str
    ) -> Layers:
        """Build layers from tables or a folder, with only the clean columns the gold layer needs.

        Bookings and payments are prepared eagerly while the named tables are materialized.
        """
        tables = source if isinstance(source, Mapping) else TableFolder(spark, source)
        layers = cls(spark, tables, booking_columns=gold.CLEAN_INPUTS["clean_bookings"])
        run_concurrently(
            spark,
            layers.cleaning.payments.prepare,
            lambda: layers.keep(
                **{name: gold.CLEAN_INPUTS[name] for name in tables_to_materialize}
            ),
        )
        return layers

    @classmethod
    def for_gold_checks(cls, spark: SparkSession, source: Tables | str) -> Layers:
        """Configure ``for_reports`` for plans that read every clean table multiple times."""
        return cls.for_reports(
            spark, source, "clean_flights", "clean_passengers", "clean_payments"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._recipes:
            return self._given[name]
        if name not in self._derived:
            self._derived[name] = self._recipes[name]()
        return self._derived[name]

    def __contains__(self, name: object) -> bool:
        return name in self._recipes or name in self._given

    def __iter__(self) -> Iterator[str]:
        return iter(dict.fromkeys([*self._given, *self._recipes]))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def keep(self, *full_tables: str, **columns_by_table: Sequence[str]) -> Layers:
        """Eagerly materialize derived tables for reuse, in full or pruned to the given columns."""
        projections = {**dict.fromkeys(full_tables, ("*",)), **columns_by_table}

        def materialize_table(name: str) -> DataFrame:
            return materialize_as_parquet(self[name].select(*projections[name]))

        self._derived.update(
            zip(
                projections,
                map_concurrently(self._spark, materialize_table, projections),
            )
        )
        return self

    def fact_bookings(self, *, read_whole: bool = False) -> DataFrame:
        """Build the booking fact table. Set ``read_whole`` to reduce shuffling for a full read."""
        input_dfs = self["clean_bookings"], self["dim_flights"], self["dim_passengers"]
        return gold.fact_bookings(*input_dfs, self._totals(), read_whole=read_whole)

    def facts(self, *columns: str) -> DataFrame:
        """Select ``fact_bookings`` columns using only the required joins. Date parts are unsupported."""
        facts = self["clean_bookings"]
        requested_columns = set(columns)
        if requested_columns & {"passenger_age_group"}:
            facts = gold.with_age_group(facts, self["dim_passengers"])
        if requested_columns & {*gold.PAYMENT_COLUMNS}:
            facts = gold.with_payments(facts, self._totals())
        if requested_columns & {*gold.FLIGHT_COLUMNS, "flight_match_status"}:
            facts = gold.with_flight_details(facts, self["dim_flights"])
        return facts.select(*columns)

    def _totals(self) -> DataFrame:
        return gold.aggregate_payments_by_booking(self["clean_payments"])
