"""Page ingest as a Structured Streaming job over arriving stored pages.

Crawled pages (the ``crawl_pages`` layout) land as files in a folder, in any
order: a bout page may land before the event page that links to it.  A bout
row needs both (the event page gives its event URL and date), so the stream
keeps two small stored tables besides its outputs:

- the event cards seen so far (bout link -> event page, date);
- the parsed bout pages seen so far, including those still waiting for their
  event page.

Each micro-batch parses only its own pages, then joins the bout links it
touched (new bout pages, or bouts named on new event cards) against both
stored tables, so a held bout page is released as soon as its event page
arrives.  Rows are appended keyed by id (bouts) and profile URL (fighters),
which makes replays and restarts add nothing twice; the result equals the
batch page ingest over every page that has arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ringside import schemas
from ringside.plans import page_jobs
from ringside.sources import pages as P
from ringside.sources.tables import _materialize, append_new_rows, read_if_exists

CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("event_url", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("bout_url", T.StringType()),
    ]
)


@dataclass
class PageStreamPaths:
    """Where the stream keeps its tables and progress (all under one shared folder)."""

    root: str

    @property
    def bouts(self) -> str:
        return f"{self.root}/bouts"

    @property
    def fighters(self) -> str:
        return f"{self.root}/fighters"

    @property
    def bout_rejects(self) -> str:
        return f"{self.root}/bout_rejects"

    @property
    def fighter_rejects(self) -> str:
        return f"{self.root}/fighter_rejects"

    @property
    def cards(self) -> str:
        return f"{self.root}/event_cards"

    @property
    def parsed(self) -> str:
        return f"{self.root}/parsed_bout_pages"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def ingest_pages_batch(spark: SparkSession, batch: DataFrame, known_bouts: DataFrame, known_fighters: DataFrame,
                       paths: PageStreamPaths) -> None:
    """Fold one batch of stored pages into the bouts and fighters additions (idempotent)."""
    cards = _materialize(spark, P.event_cards(batch).select(*[f.name for f in CARD_SCHEMA.fields]), paths.cards)
    parsed = _materialize(spark, P.bout_pages(batch), paths.parsed)
    append_new_rows(spark, page_jobs.bout_rejects(parsed), paths.bout_rejects, ["page_id"])
    good = parsed.filter(F.col("reject_reason").isNull())

    touched = good.select("bout_url").unionByName(cards.select("bout_url")).distinct()
    all_cards = read_if_exists(spark, paths.cards, CARD_SCHEMA).unionByName(cards)
    all_parsed = read_if_exists(spark, paths.parsed, P.BOUT_PAGE_SCHEMA).unionByName(good)
    rows = page_jobs.bout_rows_from_cards(
        all_cards.join(touched, "bout_url", "left_semi"), all_parsed.join(touched, "bout_url", "left_semi")
    )
    fresh = rows.join(known_bouts.select("id"), "id", "left_anti").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.BOUTS.fields]
    )
    append_new_rows(spark, fresh, paths.bouts, ["id"])

    page_jobs.ingest_fighter_pages(spark, batch, known_fighters, paths.fighters, paths.fighter_rejects)

    # Join inputs recorded last: a replay of this batch redoes the join above.
    append_new_rows(spark, cards, paths.cards, ["page_id", "position"])
    append_new_rows(spark, good, paths.parsed, ["page_id"])


def start_page_stream(
    spark: SparkSession,
    source_dir: str,
    known_bouts: DataFrame,
    known_fighters: DataFrame,
    paths: PageStreamPaths,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over page files in ``source_dir``.

    With ``available_now`` the stream processes what has arrived and stops; a
    later start with the same ``paths`` resumes from its checkpoint.
    """
    reader = spark.readStream.schema(schemas.CRAWL_PAGES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.parquet(source_dir)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_pages_batch(spark, batch, known_bouts, known_fighters, paths)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def added_bouts(spark: SparkSession, paths: PageStreamPaths) -> DataFrame:
    """Bouts rows the stream has appended so far."""
    return read_if_exists(spark, paths.bouts, schemas.BOUTS)


def added_fighters(spark: SparkSession, paths: PageStreamPaths) -> DataFrame:
    """Fighters rows the stream has appended so far."""
    schema = T.StructType(list(P.PROFILE_SCHEMA.fields) + [T.StructField("id", T.LongType())])
    return read_if_exists(spark, paths.fighters, schema)
