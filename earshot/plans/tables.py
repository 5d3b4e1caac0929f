"""Shared job inputs: raw tables, labellers and derived tables."""

import copy
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, mode, when

from earshot.cluster.sizes import repartition_small_input
from earshot.cluster.storage import materialize
from earshot.functions.scores import is_complaint
from earshot.operators.enrichment import enrich
from earshot.operators.insights import (
    call_rollup,
    customer_insights,
    prune_unused_transcripts,
)
from earshot.operators.labels import (
    CategoryRule,
    Labeller,
    ProductRule,
    SentimentRule,
    category_cues,
    label_calls,
)
from earshot.operators.terms import ContentWordLabeller
from earshot.schemas import CALL_COLUMNS, ENRICHED_COLUMNS
from earshot.semantic.model import CALLS, CUSTOMERS, PURCHASES
from earshot.semantic.reports import get_max_date
from earshot.semantic.requests import Request
from earshot.semantic.view import SemanticView
from earshot.sources.dataset import Dataset, validate_sources
from earshot.sources.warehouse import CUSTOMER_INSIGHTS, ENRICHED_CALLS, Warehouse

# The labellers for `overall_sentiment` and `call_category`; None selects the rule-based defaults.
Labellers = tuple[Labeller, Labeller] | None

_NAMESPACES = ("raw", "analytics", "audit")


class Tables:
    """Access to the tables in a data folder. Tables stored in `warehouse` take precedence.

    This lets the same report run on raw files, labelling calls on the fly, or on a built warehouse,
    where it reads the stored labels without scanning any transcripts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse | None = None,
        starter_vocabulary: bool = False,
    ):
        self.dataset = Dataset(spark, folder, starter_vocabulary)
        self._warehouse = warehouse
        self._labellers: Labellers = None

    @classmethod
    def of(
        cls, spark: SparkSession, data: "Data", labellers: Labellers = None
    ) -> "Tables":
        """Resolve a job's `data` argument to `Tables`, optionally overriding the labellers."""
        tables = data if isinstance(data, Tables) else cls(spark, data)
        if labellers is not None:
            tables = copy.copy(tables)
            tables._labellers = labellers
        return tables

    def __getitem__(self, name: str) -> DataFrame:
        stored = self._stored(f"raw.{name}")
        return self.dataset.table(name) if stored is None else stored

    def stored(self, name: str) -> DataFrame | None:
        """Return the warehouse table with this qualified or unqualified name, or None."""
        qualified_names = (
            [name]
            if "." in name
            else [f"{namespace}.{name}" for namespace in _NAMESPACES]
        )
        return next(
            (df for df in map(self._stored, qualified_names) if df is not None), None
        )

    def latest_call_day(self) -> date | None:
        """Return the latest call date among the calls that `enriched` returns."""
        stored = self._stored(ENRICHED_CALLS)
        return get_max_date(self.calls if stored is None else stored)

    def require(self, *names: str) -> None:
        """Raise `SourceError` unless these input tables exist with their declared columns."""
        sources = {name: self._stored(f"raw.{name}") for name in names}
        sources.update(
            {
                name: self.dataset.as_written(name)
                for name in names
                if sources[name] is None
            }
        )
        validate_sources(sources)

    @cached_property
    def calls(self) -> DataFrame:
        """The raw calls."""
        return self["call_transcripts"]

    @cached_property
    def transcripts(self) -> DataFrame:
        """The raw calls, repartitioned if needed to parallelize text processing."""
        return repartition_small_input(self.calls)

    @cached_property
    def customers(self) -> DataFrame:
        """The raw customer profiles."""
        return self["customers"]

    @cached_property
    def purchases(self) -> DataFrame:
        """The raw purchases."""
        return self["purchases"]

    @cached_property
    def products(self) -> DataFrame:
        """The catalog, falling back to the purchased products with their most frequent category."""
        if self.dataset.has("products"):
            return self["products"]
        valid_purchases = self.purchases.dropna(
            subset=["product_name", "product_category"]
        )
        return valid_purchases.groupBy("product_name").agg(
            mode("product_category", deterministic=True).alias("product_category")
        )

    @cached_property
    def category_names(self) -> list[str]:
        """The distinct category names, ordered by `category_id`."""
        rows = (
            self["call_categories"].orderBy("category_id").select("category").collect()
        )
        return list(dict.fromkeys(row.category for row in rows))

    @cached_property
    def sentiment(self) -> SentimentRule:
        """The sentiment rule built from this dataset's lexicon."""
        return SentimentRule(self["lexicon"])

    @cached_property
    def category(self) -> CategoryRule:
        """The category rule built from this dataset's cues."""
        return CategoryRule(category_cues(self["call_categories"]))

    @cached_property
    def product(self) -> ProductRule:
        """The product rule built from this dataset's catalog."""
        return ProductRule(self.products)

    @cached_property
    def content(self) -> ContentWordLabeller:
        """The content word labeller, which filters words by this dataset's lexicon and catalog."""
        return ContentWordLabeller(self["lexicon"], self.products)

    @property
    def sentiment_labeller(self) -> Labeller:
        """The sentiment labeller used for enrichment."""
        return self._labellers[0] if self._labellers else self.sentiment

    @property
    def labellers(self) -> tuple[Labeller, Labeller]:
        """The sentiment and category labellers used for enrichment."""
        return self._labellers or (self.sentiment, self.category)

    def labelled(self, *labellers: Labeller) -> DataFrame:
        """Return the raw calls with the columns added by the given labellers."""
        return label_calls(self.transcripts, *labellers)

    def enriched(
        self, where: Column | None = None, category: bool = True, product: bool = False
    ) -> DataFrame:
        """Return the enriched calls, optionally filtered by a predicate on the raw call columns.

        Pass `category=False` if the category is not needed; the column may then be left null.
        """
        stored = self._stored(ENRICHED_CALLS)
        calls = self.transcripts if stored is None else stored.select(*ENRICHED_COLUMNS)
        calls = calls if where is None else calls.where(where)
        extra_labellers = {"product_name": self.product} if product else {}
        if stored is not None:
            df = label_calls(calls, *extra_labellers.values())
        else:
            df = self._enrich(calls, category, *extra_labellers.values())
        return df.select(*ENRICHED_COLUMNS, *extra_labellers)

    def enriched_for_rollup(
        self, category: bool = True, product: bool = False, complaint_text: bool = False
    ) -> DataFrame:
        """Return the enriched calls with the transcripts pruned for aggregation.

        Only transcripts needed to break ties for a customer's latest call are kept. With
        `complaint_text`, the transcript of each customer's latest complaint is kept too.
        """
        if self._stored(ENRICHED_CALLS) is not None:
            complaint_filter = is_complaint() if complaint_text else None
            return prune_unused_transcripts(
                self.enriched(product=product), complaint_filter, self.enriched()
            )

        def prune_transcripts(labelled: DataFrame) -> DataFrame:
            """Prune transcripts during labelling, to keep them out of the customer profile join.

            The latest complaint is unknown until all calls are labelled, so with `complaint_text`
            every complaint keeps its transcript.
            """
            complaint_transcript = when(
                is_complaint() & lit(complaint_text), col("transcript")
            )
            pruned = prune_unused_transcripts(
                labelled.withColumn("_said", complaint_transcript), keys_like=self.calls
            )
            return pruned.withColumn("transcript", coalesce("transcript", "_said"))

        extra_labellers = {"product_name": self.product} if product else {}
        df = self._enrich(
            self.transcripts, category, *extra_labellers.values(), prune_transcripts
        )
        return df.select(*ENRICHED_COLUMNS, *extra_labellers)

    def insights(
        self, category: bool = True, complaint_text: bool = False
    ) -> DataFrame:
        """Return the customer insights. Columns that are not requested may be left null."""
        stored = self._stored(CUSTOMER_INSIGHTS)
        if stored is not None:
            return stored
        enriched = self.enriched_for_rollup(category, complaint_text=complaint_text)
        return customer_insights(enriched, self.purchases)

    def enriched_and_insights(self) -> tuple[DataFrame, DataFrame]:
        """Return both derived tables, labelling the calls only once."""
        enriched = self._settled(self.enriched())
        insights = self._stored(CUSTOMER_INSIGHTS)
        if insights is None:
            insights = customer_insights(
                prune_unused_transcripts(enriched, is_complaint()), self.purchases
            )
        return enriched, insights

    def view(self) -> SemanticView:
        """Return the semantic view. If nothing is stored, a request computes only what it reads."""
        return SemanticView(self._derive_for)

    def shared_view(self, transcripts: bool = False) -> SemanticView:
        """Return a semantic view that labels the calls once and reuses them across requests.

        Requests can group or filter by transcript only if `transcripts` is True.
        """
        get_enriched = self.enriched if transcripts else self.enriched_for_rollup
        enriched = materialize(get_enriched(product=True))
        insights = self._stored(CUSTOMER_INSIGHTS)
        if insights is None:
            insights = materialize(customer_insights(enriched, self.purchases))
        return SemanticView.over(enriched, insights, self.purchases)

    def _derive_for(self, request: Request) -> dict[str, DataFrame]:
        category_columns = ("latest_call_category", "last_negative_category")
        needs_category = request.touches("call_category", *category_columns)
        needs_product = request.touches("product_name")
        if request.tables == {CUSTOMERS}:
            return {CUSTOMERS: self.insights(needs_category)}
        if request.tables == {CALLS}:
            return {
                CALLS: self.enriched(
                    request.condition(CALLS, CALL_COLUMNS),
                    needs_category,
                    needs_product,
                )
            }

        insights = self._stored(CUSTOMER_INSIGHTS)
        # Unless used as a dimension, the transcript only breaks ties for a customer's latest call.
        needs_call_order = request.touches(
            "sentiment_trend", "latest_call_sentiment", *category_columns
        )
        if request.touches("transcript"):
            enriched = self.enriched(category=needs_category, product=needs_product)
        elif needs_call_order and insights is None:
            enriched = self.enriched_for_rollup(needs_category, needs_product)
        else:
            enriched = _with_null_column(
                self.enriched(category=needs_category, product=needs_product),
                "transcript",
            )
        tables = {CALLS: self._settled(enriched)}
        if PURCHASES in request.tables:
            tables[PURCHASES] = self.purchases
        needs_spend = any(
            m.name in ("avg_total_spend", "avg_transactions") for m in request.metrics
        )
        tables[CUSTOMERS] = (
            self._roll_up(tables[CALLS], needs_spend) if insights is None else insights
        )
        return tables

    def _enrich(
        self, calls: DataFrame, category: bool, *extra_labellers: Labeller
    ) -> DataFrame:
        labellers = (
            self.labellers
            if category
            else (self.sentiment_labeller, _with_null_category)
        )
        return enrich(calls, self.customers, [*labellers, *extra_labellers])

    def _settled(self, enriched: DataFrame) -> DataFrame:
        """Materialize the enriched calls, unless already stored, to avoid relabelling on reuse."""
        return (
            materialize(enriched) if self._stored(ENRICHED_CALLS) is None else enriched
        )

    def _roll_up(self, enriched: DataFrame, include_spend: bool) -> DataFrame:
        return (
            customer_insights(enriched, self.purchases)
            if include_spend
            else call_rollup(enriched)
        )

    def _stored(self, table: str) -> DataFrame | None:
        if self._warehouse is None or not self._warehouse.has(table):
            return None
        return self._warehouse.read(table)


Data = str | Tables


def _with_null_category(rows: DataFrame) -> DataFrame:
    return _with_null_column(rows, "call_category")


def _with_null_column(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(column, lit(None).cast("string"))
