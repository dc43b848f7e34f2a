"""Paged JSON APIs: parallel page fetching, record selection and normalisation into tables.

``read_pages`` walks page-numbered feeds that publish no page count. Pages are requested in
waves: every open feed asks for its next ``wave`` pages at once, executors fetch them in
parallel, and the fetched bodies are appended to a page store. After each wave only a one-row-
per-feed summary (the first empty page seen) comes back to the driver; feeds that reached an
empty or missing page are closed, the others continue with a doubled wave. Each page is
requested exactly once, and pages at or after a feed's first empty page are dropped, so the
result equals a one-by-one walk that stops at the first empty page.

``select_records`` turns bodies into one row per array element or per object entry, keeping
each record as JSON text; ``normalise`` flattens nested objects into ``parent__child`` columns
and splits arrays into child tables keyed by the parent's id columns and the element index.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators import writers as w

PAGE_SCHEMA = "feed string, page int, body string"


@dataclass(frozen=True)
class PagedSource:
    """Where pages live: ``url`` is a template with ``{feed}`` and ``{page}`` placeholders."""

    url: str
    params: tuple = ()
    token: str | None = None
    timeout: float = 300.0

    def page_url(self, feed: str, page: int) -> str:
        url = self.url.format(feed=urllib.parse.quote(feed), page=page)
        if self.params:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(list(self.params))
        return url


def fetch_body(source: PagedSource, feed: str, page: int) -> str | None:
    """Body of one page, or None when the page does not exist."""
    req = urllib.request.Request(source.page_url(feed, page))
    if source.token:
        req.add_header("Authorization", f"Bearer {source.token}")
    try:
        with urllib.request.urlopen(req, timeout=source.timeout) as resp:
            return resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        if err.code == 404:
            return None
        raise
    except (FileNotFoundError, urllib.error.URLError) as err:
        if isinstance(err, urllib.error.URLError) and not isinstance(getattr(err, "reason", None), FileNotFoundError):
            raise
        return None


def _fetcher(source: PagedSource):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bodies = [fetch_body(source, f, int(p)) for f, p in zip(pdf["feed"], pdf["page"])]
            yield pd.DataFrame({"feed": pdf["feed"], "page": pdf["page"].astype("int32"), "body": bodies})
    return run


def _without_leading_space(body: F.Column) -> F.Column:
    return F.regexp_replace(body, r"^\s+", "")


def record_count(body) -> F.Column:
    """Array elements or object keys in a JSON body; 0 for an empty body or a missing page.

    Other text stops the read: a page that cannot be read is not the end of its feed.
    """
    b = _without_leading_space(body)
    n = (F.when(b.startswith("["), F.size(F.from_json(body, "array<string>")))
         .when(b.startswith("{"), F.size(F.from_json(body, "map<string,string>"))))
    unreadable = F.raise_error(F.concat(F.lit("not a JSON array or object: "), F.substring(b, 1, 80))).cast("int")
    return F.when(F.coalesce(b, F.lit("")) == "", F.lit(0)).when(n >= 0, n).otherwise(unreadable)


def read_pages(spark: SparkSession, source: PagedSource, feeds: Sequence[str], store: str,
               first_page: int = 1, wave: int = 8, max_wave: int = 512) -> DataFrame:
    """``(feed, page, body, records)`` of every page read before each feed's first empty page."""
    open_feeds = {f: first_page for f in feeds}
    stops: dict[str, int] = {}
    size = wave
    parallelism = spark.sparkContext.defaultParallelism
    while open_feeds:
        requests = [(f, p) for f, nxt in open_feeds.items() for p in range(nxt, nxt + size)]
        req = spark.createDataFrame(requests, "feed string, page int").repartition(min(len(requests), parallelism * 4))
        fetched = req.mapInPandas(_fetcher(source), PAGE_SCHEMA)
        w.append(fetched.withColumn("records", record_count(F.col("body")))
                 .withColumn("missing", F.col("body").isNull()), store)
        # The summary reads only (feed, page, records, missing), never the bodies.
        wave_pages = w.read_table(spark, store).where(F.col("feed").isin(list(open_feeds)))
        firsts = (wave_pages.where(F.col("missing") | (F.col("records") == 0))
                  .groupBy("feed").agg(F.min("page").alias("stop")).collect())
        for row in firsts:
            stops[row.feed] = row.stop
            open_feeds.pop(row.feed, None)
        open_feeds = {f: nxt + size for f, nxt in open_feeds.items()}
        size = min(size * 2, max_wave)
    pages = w.read_table(spark, store)
    limits = spark.createDataFrame(list(stops.items()), "feed string, stop int")
    return (pages.join(F.broadcast(limits), "feed").where(F.col("page") < F.col("stop"))
            .select("feed", "page", "body", "records"))


def select_records(pages: DataFrame, body_col: str = "body",
                   keep: Sequence[str] = ("feed", "page")) -> DataFrame:
    """One row per record: array elements (``record_key`` NULL) or object entries (in body order).

    ``record`` is the JSON text of the element or value. Empty bodies give no rows.
    """
    body = F.col(body_col)
    b = _without_leading_space(body)
    arrays = (pages.where(b.startswith("["))
              .select(*keep, F.posexplode(F.from_json(body, "array<variant>")).alias("position", "v"))
              .select(*keep, F.col("position").cast("int"), F.lit(None).cast("string").alias("record_key"),
                      F.coalesce(F.to_json("v"), F.lit("null")).alias("record")))
    objects = (pages.where(b.startswith("{"))
               .select(*keep, F.posexplode(F.from_json(body, "map<string,variant>")).alias("position", "k", "v"))
               .select(*keep, F.col("position").cast("int"), F.col("k").alias("record_key"),
                       F.coalesce(F.to_json("v"), F.lit("null")).alias("record")))
    return arrays.unionByName(objects)


def _flatten(prefix: str, dt: T.DataType, path: str) -> tuple[list, list]:
    """Scalar leaves ``(path, name)`` and array fields ``(name, path, element type)`` of a struct;
    nested names are joined as ``a__b``."""
    leaves, arrays = [], []
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            name = f"{prefix}__{f.name}" if prefix else f.name
            sub_path = f"{path}.`{f.name}`" if path else f"`{f.name}`"
            lv, ar = _flatten(name, f.dataType, sub_path)
            leaves += lv
            arrays += ar
    elif isinstance(dt, T.ArrayType):
        arrays.append((prefix, path, dt.elementType))
    else:
        leaves.append((path, prefix))
    return leaves, arrays


def normalise(records: DataFrame, schema: T.StructType, id_cols: Sequence[str], name: str,
              record_col: str = "record", options: dict | None = None) -> dict[str, DataFrame]:
    """Parse JSON records under ``schema`` into a root table and one child table per list, to any depth.

    Missing fields and JSON nulls read NULL. Child tables, named ``<parent>__<list>``, carry
    ``id_cols`` and ``index``, the row's place in its list. Tables below them also carry their
    parents' places as ``<list>__index``, so each row joins its parent on these columns.
    """
    tables: dict[str, DataFrame] = {}

    def add(df: DataFrame, keys: list[str], table: str, own: str, path: str, kind: T.DataType) -> None:
        leaves, lists = _flatten("", kind, path)
        tables[table] = df.select(*keys, *[F.col(p).alias(n or "value") for p, n in leaves])
        above = [f"{own}__index" if k == "index" else k for k in keys]
        for child, where, element in lists:
            child = child or "value"
            rows = df.select(*[F.col(k).alias(n) for k, n in zip(keys, above)], F.posexplode(where).alias("index", "__value"))
            add(rows.withColumn("index", F.col("index").cast("int")), [*above, "index"], f"{table}__{child}", child, "__value", element)

    add(records.select(*id_cols, F.from_json(F.col(record_col), schema, options or {}).alias("__r")), list(id_cols), name, name, "__r", schema)
    return tables
