"""Single access point for the input tables and the derived views shared across jobs."""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxlake.events.domains import INVENTORY, Domain
from rxlake.events.silver import build_silver_events
from rxlake.functions.times import utc_day
from rxlake.sources import broker, folders, master
from rxlake.sources.jdbc import Database, read_operational_table
from rxlake.sources.schemas import OPERATIONAL_TABLES, SCHEMAS
from rxlake.warehouse.balance import filter_known_stock, compute_lot_balances


class InputTables:
    """Lazy reader for the input tables in a data directory, e.g. ``inputs["invoices"]``.

    If ``database`` is set, operational tables are read over JDBC instead. Setting ``known_at`` gives
    a point-in-time view of broker records and extracts: only records that arrived before that time
    and extracts dated on or before that day are included.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        database: Database | None = None,
        known_at: datetime | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.database = database
        self.known_at = known_at

    def __getitem__(self, name: str) -> DataFrame:
        if self.database and name in OPERATIONAL_TABLES:
            return read_operational_table(self.spark, self.database, name)
        return folders.read_table(self.spark, self.data_dir, name)

    def with_line_fields(self, name: str, fields: Sequence[str]) -> DataFrame:
        """Read a table with line_items pruned to ``fields``, so the Parquet scan skips the other nested columns."""
        schema = StructType.fromDDL(SCHEMAS[name])
        line_items_type = schema["line_items"].dataType
        line_items_type.elementType = StructType(
            [line_items_type.elementType[field] for field in fields]
        )
        return (
            self[name].to(schema)
            if self.database
            else folders.read_table(self.spark, self.data_dir, name, schema)
        )

    @cached_property
    def records(self) -> DataFrame:
        """Broker records for all topics, in the bronze schema."""
        broker_log = self["topic_records"]
        return broker.from_log(
            broker_log.filter(F.col("broker_time") < self.known_at)
            if self.known_at
            else broker_log
        )

    @cached_property
    def extracts(self) -> DataFrame:
        """All master data extracts."""
        extracts = self["master_extracts"]
        return (
            extracts.filter(F.col("extract_date") <= utc_day(F.lit(self.known_at)))
            if self.known_at
            else extracts
        )

    @cached_property
    def products(self) -> DataFrame:
        """The current products."""
        return master.get_latest_extract(self.extracts, "product")

    @cached_property
    def suppliers(self) -> DataFrame:
        """The current suppliers."""
        return master.get_latest_extract(self.extracts, "supplier")

    @cached_property
    def warehouses(self) -> DataFrame:
        """The current warehouses."""
        return master.get_latest_extract(self.extracts, "warehouse")

    def silver(self, domain: Domain) -> DataFrame:
        """Derive a domain's silver events from the broker log without materializing them."""
        return build_silver_events(self.records, domain)

    @cached_property
    def lots(self) -> DataFrame:
        """Lot balances for current products and warehouses."""
        return filter_known_stock(
            compute_lot_balances(self.silver(INVENTORY)), self.products, self.warehouses
        )

    def stream_records(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the broker log as a streaming DataFrame in the bronze schema."""
        return broker.from_log(
            folders.stream_table(
                self.spark, self.data_dir, "topic_records", files_per_batch
            )
        )

    def stream_requests(self, files_per_batch: int | None = None) -> DataFrame:
        """Read operator requests as a streaming DataFrame."""
        return folders.stream_table(
            self.spark, self.data_dir, "operator_requests", files_per_batch
        )
