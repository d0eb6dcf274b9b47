"""Provider listing and search-request validation.

The provider registry is a fixed dimension of a handful of rows, so it is read once into a
small :class:`Registry` object and applied to request tables as literal expressions (a CASE
over provider names). No join is planned against it, and nothing grows with the request table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litspark.functions import trim_whitespace
from litspark.sources.providers import ProviderSpec, abs_marker_for, get_provider, providers

DEFAULT_COUNT = 10
# Who a provider can write to about the harvester's requests, unless a job names someone.
DEFAULT_CONTACT = "harvest@literature.example"
MAX_COUNT = 1000
DEFAULT_PAGE_SIZE = 0
MAX_PAGE_SIZE = 200
# Rows asked per page when the caller leaves the page size automatic.
AUTO_PAGE_SIZE = 25

# A registry is a handful of provider rows; a larger one is a wrong input, not a dimension.
MAX_REGISTRY_ROWS = 10_000


@dataclass(frozen=True)
class ProviderEntry:
    provider: str
    requires_key: bool
    is_default: bool
    base_url: str
    paging: str
    max_page_size: int
    payload_format: str


@dataclass(frozen=True)
class Registry:
    """The registered providers, sorted by name, with the default among them."""

    entries: tuple[ProviderEntry, ...]

    @property
    def names(self) -> list[str]:
        return [e.provider for e in self.entries]

    @property
    def default(self) -> str:
        found = [e.provider for e in self.entries if e.is_default]
        if len(found) != 1:
            raise ValueError(f"the registry must have exactly one default provider, has {found}")
        return found[0]

    def entry(self, name: str) -> ProviderEntry:
        for e in self.entries:
            if e.provider == name:
                return e
        raise KeyError(name)

    def abs_marker(self, name: str = "arxiv") -> str:
        """Abstract-page marker of an arXiv-style provider, from its registered address."""
        try:
            return abs_marker_for(self.entry(name).base_url)
        except KeyError:
            return abs_marker_for(None)

    def spec(self, name: str) -> ProviderSpec:
        return get_provider(name)

    def lookup(self, key: Column, field: str, dtype: str = "string") -> Column:
        """A CASE expression mapping a provider-name column to one registry field."""
        expr = None
        for e in self.entries:
            value = F.lit(getattr(e, field)).cast(dtype)
            expr = F.when(key == e.provider, value) if expr is None else expr.when(
                key == e.provider, value)
        return expr if expr is not None else F.lit(None).cast(dtype)

    def spec_lookup(self, key: Column, attr: str, dtype: str = "string") -> Column:
        """A CASE expression mapping a provider-name column to one attribute of its spec."""
        expr = None
        for name in self.names:
            value = F.lit(getattr(get_provider(name), attr)).cast(dtype)
            expr = F.when(key == name, value) if expr is None else expr.when(key == name, value)
        return expr if expr is not None else F.lit(None).cast(dtype)


def load_registry(registry: DataFrame, include_custom: bool = True) -> Registry:
    """Read the provider registry table; registered custom providers are appended.

    A custom provider (see :func:`litspark.sources.providers.register_provider`) that the table
    does not list is added from its spec, never as the default.
    """
    rows = registry.limit(MAX_REGISTRY_ROWS + 1).collect()
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError("the provider registry is not a small dimension table")
    entries = {
        r["provider"]: ProviderEntry(r["provider"], bool(r["requires_key"]), bool(r["is_default"]),
                                     r["base_url"], r["paging"], int(r["max_page_size"]),
                                     r["payload_format"])
        for r in rows
    }
    if include_custom:
        for spec in providers():
            if spec.name not in entries and spec.custom:
                entries[spec.name] = ProviderEntry(spec.name, spec.requires_key, False,
                                                   spec.base_url, spec.paging,
                                                   spec.max_page_size, spec.payload_format)
    return Registry(tuple(entries[n] for n in sorted(entries)))


def list_providers(spark: SparkSession, registry: Registry, view: str | None = "list_providers"
                   ) -> DataFrame:
    """One row per provider, sorted by name: provider, requires_key, default.

    The listing is a local relation (no scan, no network); with ``view`` it is also registered
    as a session view.
    """
    schema = T.StructType([
        T.StructField("provider", T.StringType(), False),
        T.StructField("requires_key", T.BooleanType(), False),
        T.StructField("default", T.BooleanType(), False),
    ])
    df = spark.createDataFrame(
        [(e.provider, e.requires_key, e.is_default) for e in registry.entries], schema)
    df = df.orderBy("provider")
    if view:
        df.createOrReplaceTempView(view)
    return df


def filter_providers(listing: DataFrame) -> DataFrame:
    """The default provider and the providers that need no key, once each."""
    return (listing.where(F.col("default") | ~F.col("requires_key"))
            .select("provider", F.col("default").alias("is_default"),
                    (~F.col("requires_key")).alias("keyless")))


def resolve_provider(typed: Column, registry: Registry) -> Column:
    """Registry name for a typed provider: NULL/empty means the default; otherwise trimmed
    and lower-cased, and NULL when the registry does not know it."""
    key = F.when(typed.isNull() | (typed == ""), F.lit(registry.default)).otherwise(
        F.lower(trim_whitespace(typed)))
    return F.when(key.isin(registry.names), key)


def validate_requests(requests: DataFrame, registry: Registry) -> DataFrame:
    """Defaults, bounds and provider resolution for every request.

    Output: request_id, query, provider (resolved, NULL when unknown), count, page_size (after
    defaults), valid, error (NULL when valid; otherwise every failing argument, '; '-joined).
    """
    typed = F.col("provider")
    provider = resolve_provider(typed, registry)
    count = F.coalesce(F.col("count"), F.lit(DEFAULT_COUNT))
    page_size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    names = ", ".join(registry.names)
    errors = [
        F.when(F.col("query").isNull(), F.lit("query must not be NULL")),
        F.when(provider.isNull(), F.format_string(
            "no provider is registered as '%s', only " + names.replace("%", "%%"), typed)),
        F.when(~count.between(1, MAX_COUNT), F.format_string(
            f"count must be between 1 and {MAX_COUNT}, got %d", count)),
        F.when(~page_size.between(0, MAX_PAGE_SIZE), F.format_string(
            f"page_size must be between 0 and {MAX_PAGE_SIZE}, got %d", page_size)),
    ]
    error = F.nullif(F.concat_ws("; ", *errors), F.lit(""))
    return requests.select(
        "request_id", "query", provider.alias("provider"), count.cast("int").alias("count"),
        page_size.cast("int").alias("page_size"), error.isNull().alias("valid"),
        error.alias("error"))


def fail_on_invalid(validated: DataFrame) -> None:
    """Fail-fast mode: raise on the first invalid request (by request_id)."""
    bad = validated.where(~F.col("valid")).orderBy("request_id").limit(1).collect()
    if bad:
        raise ValueError(f"request {bad[0]['request_id']}: {bad[0]['error']}")


def valid_requests(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("valid")).drop("valid", "error")


def requested_page_size(count: Column, page_size: Column) -> Column:
    """Rows asked for on the first page: the explicit size, else min(25, count)."""
    return F.when(page_size != 0, page_size).otherwise(F.least(F.lit(AUTO_PAGE_SIZE), count))


def first_page_requests(valid: DataFrame, registry: Registry) -> DataFrame:
    """The first provider request of every valid search request, as its parts."""
    p = F.col("provider")
    asked = requested_page_size(F.col("count"), F.col("page_size"))
    size = F.greatest(F.lit(1), F.least(asked, registry.lookup(p, "max_page_size", "int")))
    return valid.select(
        "request_id", "provider",
        registry.lookup(p, "base_url").alias("base_url"),
        registry.spec_lookup(p, "query_param").alias("search_param"),
        F.concat(registry.spec_lookup(p, "query_prefix"), F.col("query")).alias("search_value"),
        registry.spec_lookup(p, "size_param").alias("size_param"),
        size.cast("int").alias("size"),
        registry.spec_lookup(p, "position_param").alias("position_param"),
        registry.spec_lookup(p, "first_position").alias("position"),
        registry.spec_lookup(p, "sends_contact", "boolean").alias("sends_contact"),
        registry.spec_lookup(p, "accept").alias("accept"),
    )


def next_page_requests(valid: DataFrame, state: DataFrame, registry: Registry,
                       contact: str = DEFAULT_CONTACT) -> DataFrame:
    """The next provider request of every harvest that is not done.

    ``state`` is the result of the resume job: state, next_page_no, next_position and
    rows_emitted per request. The automatic page size covers the rows still missing; providers
    that take a contact address get ``contact``.
    """
    todo = valid.join(state.where("state <> 'done'").select(
        "request_id", "state", F.col("next_page_no").alias("page_no"), "next_position",
        "rows_emitted"), "request_id")
    remaining = (F.col("count") - F.col("rows_emitted")).cast("int")
    parts = first_page_requests(todo.withColumn("count", remaining), registry)
    moved = todo.select("request_id", "state", "page_no", remaining.alias("remaining"),
                        "next_position")
    return (parts.drop("position").join(moved, "request_id")
            .withColumn("mailto", F.when(F.col("sends_contact"), F.lit(contact)))
            .select("request_id", "provider", "state", "page_no", "remaining", "base_url",
                    "search_param", "search_value", "size_param", "size", "position_param",
                    F.col("next_position").alias("position"), "mailto", "accept"))
