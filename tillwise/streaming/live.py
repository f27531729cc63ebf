"""Live table definitions that connect each streaming job to its inputs in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.ml.propensity import MODEL_NAME
from tillwise.ml.runs import load_latest_model
from tillwise.plans.incremental import BasketMerge, CurrentOrders, DailyRevenueLedger
from tillwise.plans.training import RECOMMENDATIONS_TABLE
from tillwise.sources.lakehouse import open_lakehouse
from tillwise.sources.tables import read_table, stream_table
from tillwise.sources.workspace import materialize
from tillwise.streaming import jobs
from tillwise.streaming.sinks import LiveTable

LIVE_TABLES = (
    "till_records",
    "hourly_revenue",
    "attach_status",
    "restaurant_conversion",
    "coupon_decisions",
    "addon_offers",
    "baskets",
    "daily_revenue",
    "current_orders",
)


@dataclass(frozen=True)
class LiveTableLauncher:
    """Starts one of the ``LIVE_TABLES`` under ``folder``, or resumes it from its checkpoint.

    Without an ``interval``, the job processes all available files and then stops.
    """

    spark: SparkSession
    data_dir: str
    folder: str
    interval: str | None = None

    def till_records(self) -> LiveTable:
        """Ingest till CSV files arriving in ``data_dir`` as typed records."""
        return self._start(jobs.ingest_till_files, self.spark, self.data_dir)

    def hourly_revenue(self) -> LiveTable:
        """Track anchor and add-on revenue per store and hour."""
        return self._start(jobs.track_hourly_revenue, self._lines(), self._products())

    def attach_status(self) -> LiveTable:
        """Track the attach status of each anchor receipt."""
        return self._start(jobs.track_attach_status, self._lines(), self._products())

    def restaurant_conversion(self) -> LiveTable:
        """Track same-day restaurant conversion per anchor customer."""
        inputs = self._lines(), self._orders(), self._products()
        return self._start(jobs.track_restaurant_conversion, *inputs)

    def coupon_decisions(self) -> LiveTable:
        """Compute coupon decisions with the latest restaurant model in the session's lakehouse."""
        members = read_table(self.spark, self.data_dir, "loyalty_members")
        model = load_latest_model(open_lakehouse(self.spark), MODEL_NAME)
        return self._start(
            jobs.score_checkouts, self._lines(), self._products(), members, model
        )

    def addon_offers(self) -> LiveTable:
        """Select the next add-on offers from the recommendations in the session's lakehouse."""
        # Snapshot the published table so training can overwrite it while the stream runs.
        recommendations = materialize(
            open_lakehouse(self.spark).gold.read(RECOMMENDATIONS_TABLE), "advice"
        )
        return self._start(
            jobs.suggest_addons, self._lines(), self._products(), recommendations
        )

    def baskets(self) -> LiveTable:
        """Track anchor baskets and their attach flags."""
        return self._start(
            jobs.feed, BasketMerge(self._products(), self.folder), self._lines()
        )

    def daily_revenue(self) -> LiveTable:
        """Track total and late-arriving revenue per date."""
        ledger = DailyRevenueLedger(self._products(), self.folder)
        return self._start(jobs.feed, ledger, self._lines())

    def current_orders(self) -> LiveTable:
        """Track the latest version of each restaurant order."""
        return self._start(
            jobs.feed, CurrentOrders(self.spark, self.folder), self._orders()
        )

    def _start(self, job, *inputs) -> LiveTable:
        return job(*inputs, self.folder, self.interval)

    def _lines(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, "receipt_lines")

    def _orders(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, "restaurant_orders")

    def _products(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "products")
